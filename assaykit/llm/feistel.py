"""A keyed permutation of mixed-radix digit strings, implemented as a column expression.

Uses an alternating Feistel network with digit-wise addition, following Bellare et al.,
"Format-Preserving Encryption" (2009). The two halves are the digits at even and odd indices. Each
round hashes the key and one half with SHA-256 to derive the offsets added to the other half. It is
a bijection for every key, but it is not the certified FF1 cipher.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    lit,
    pmod,
    sha2,
    transform,
    when,
    xxhash64,
)

FEISTEL_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` for use in ``body`` so it is evaluated only once, even inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation determined by a secret ``key`` and a ``tweak``; ``inverse`` reverses it."""

    key: str = field(repr=False)
    tweak: str = ""
    inverse: bool = False

    def permute(self, digits: Column, radices: Column) -> Column:
        """Map an array of digits, each below its radix, to another array with the same radices."""
        if not self.key:
            raise ValueError("Pseudonyms need a key.")
        subkey = lit(hashlib.sha256(f"{self.tweak}:{self.key}".encode()).hexdigest())
        rounds = list(range(FEISTEL_ROUNDS))[:: -1 if self.inverse else 1]

        def apply_rounds(radix: Column) -> Column:
            def apply_round(state: Column, round_num: Column) -> Column:
                def is_fixed(index: Column) -> Column:
                    return (index + round_num) % 2 == 0

                def shift_digit(digest: Column, digit: Column, index: Column) -> Column:
                    offset = pmod(xxhash64(digest, index), radix[index]).cast("int")
                    shifted = pmod(
                        digit - offset if self.inverse else digit + offset, radix[index]
                    )
                    return when(is_fixed(index), digit).otherwise(shifted)

                fixed_half = F.filter(state, lambda _, index: is_fixed(index))
                message = concat(array(round_num), radix, fixed_half).cast(
                    "array<string>"
                )
                return let(
                    sha2(concat_ws(",", subkey, message), 256),
                    lambda digest: transform(
                        state, lambda digit, index: shift_digit(digest, digit, index)
                    ),
                )

            return aggregate(lit(rounds), digits.cast("array<int>"), apply_round)

        return let(radices, apply_rounds)
