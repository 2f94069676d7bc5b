"""Reports on losses, companies, clients and borrowers, implemented as DataFrame transformations.

Reports accept raw or enriched tables and use stored opening dates and commissions when present.
Dimension tables do not enforce unique keys, so reports defined over a join between a dimension and
the disbursements count every duplicate dimension row. The row-level join is never computed: both
sides are pre-aggregated and their counts multiplied.
"""
