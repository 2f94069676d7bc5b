"""Preset surname cohorts, client searches and month-end close dates for business reports."""

from datetime import date

from advancebook.operators.search import contains, equals, starts_with

FUNNEL_SURNAME = "Martínez"
EITHER_SURNAME = {"paternal": "Belmaran", "maternal": "Torvedo"}
BOTH_SURNAMES = {"paternal": "Ruiz", "maternal": "GONZALEZ"}
EXACT_SEARCHES = {
    "common_surname": [equals("paternal", "Lopez")],
    "compound_surname": [equals("paternal", "DE MARIA Y CAMPOS")],
    "first_name": [equals("first_name", "JUAN")],
    "city": [equals("city", "LEON")],
}
TWO_FIELD_SEARCHES = {
    "name_and_surname": [equals("first_name", "MARIBEL"), equals("paternal", "PEREZ")],
    "both_surnames": [equals("paternal", "RAMIREZ"), equals("maternal", "GONZALEZ")],
    "surname_and_city": [equals("paternal", "JUAREZ"), equals("city", "PUEBLA")],
}
CONTAINS_SEARCHES = {
    "first_name": [contains("first_name", "JUAN")],
    "city": [contains("city", "LEON")],
}
CITY_PREFIX = starts_with("city", "LEON")
SEARCH_WORDS = "JUAN LOPEZ LEON"
USUAL_REQUESTS = {
    "surname": [equals("paternal", "Ordúñiga")],
    "name": [equals("first_name", "Juan"), equals("paternal", "Martínez")],
    "city": [starts_with("city", "Puebla")],
}
CLOSES = (date(2022, 3, 31), date(2022, 4, 30), date(2022, 5, 31), date(2022, 6, 30))
