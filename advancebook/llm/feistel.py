"""A keyed permutation of mixed-radix values, as a Spark expression.

A value is an array of fields, each a number below its own radix. The fields at even indices form
one half of a Feistel network and those at odd indices the other. Each round adds a keyed hash of
one half to the other, modulo each radix, so the permutation is format-preserving and invertible.
See Bellare et al., "Format-Preserving Encryption" (2009).
"""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

from advancebook.llm.expressions import let

NUM_PASSES = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A format-preserving cipher keyed by ``secret``. Set ``inverse`` to decrypt."""

    secret: str = field(repr=False)
    inverse: bool = False

    def permute(self, fields: Column, radices: Column, domain: str) -> Column:
        """Encrypt or decrypt ``fields``, using a separate permutation per domain and radix list."""
        key = hashlib.sha256(f"{domain}:{self.secret}".encode()).hexdigest()
        rounds = range(NUM_PASSES - 1, -1, -1) if self.inverse else range(NUM_PASSES)
        sign = -1 if self.inverse else 1

        def apply_network(bases: Column) -> Column:
            def apply_round(state: Column, round_num: Column) -> Column:
                fixed_half = F.filter(
                    state, lambda _, index: (index + round_num) % 2 == 1
                )
                message = concat_ws(
                    "|", round_num, bases.cast("string"), fixed_half.cast("string")
                )

                def shift_field(digest: Column, value: Column, index: Column) -> Column:
                    hash_prefix = substring(
                        sha2(concat_ws("|", digest, index), 256), 1, 15
                    )
                    shifted = pmod(
                        value + sign * conv(hash_prefix, 16, 10).cast("long"),
                        bases[index],
                    )
                    return when((index + round_num) % 2 == 0, shifted).otherwise(value)

                return let(
                    sha2(concat(lit(key), message), 256),
                    lambda digest: transform(
                        state, lambda v, index: shift_field(digest, v, index)
                    ),
                )

            return aggregate(lit(list(rounds)), fields.cast("array<long>"), apply_round)

        return let(radices, apply_network)
