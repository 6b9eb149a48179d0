"""The partition that a producer's client chooses for a key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Seed and multiplier of the 32-bit MurmurHash2 that clients use.
SEED = 0x9747B28C
FACTOR = 0x5BD1E995


def _times_factor(value: Column) -> Column:
    """Lower 32 bits of the product, in two halves so that no long overflows."""
    low = value.bitwiseAND(F.lit(0xFFFF)) * F.lit(FACTOR)
    high = (F.shiftright(value, 16) * F.lit(FACTOR)).bitwiseAND(F.lit(0xFFFF))
    return (low + high * F.lit(1 << 16)).bitwiseAND(F.lit(0xFFFFFFFF))


def _mixed(value: Column, bits: int) -> Column:
    return value.bitwiseXOR(F.shiftright(value, bits))


def _little_endian(key: Column, start: Column, size: int) -> Column:
    """``size`` bytes from ``start`` (counted from 1) as a number, lowest byte first; bytes behind the end are 0."""
    data = F.concat(*[F.substring(key, start + i, F.lit(1)) for i in reversed(range(size))])
    return F.coalesce(F.conv(F.hex(data), 16, 10).cast("long"), F.lit(0).cast("long"))


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed only once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def murmur2(key: Column) -> Column:
    """32-bit MurmurHash2 of a binary column, as a number from 0 to 2^32 - 1."""
    size = F.octet_length(key)
    words = F.floor(size / 4).cast("int")

    def add(state: Column, place: Column) -> Column:
        spread = _once(_little_endian(key, place * 4 + 1, 4), lambda word: _once(_times_factor(word), lambda w: _mixed(w, 24)))
        return _times_factor(state).bitwiseXOR(_once(spread, _times_factor))

    def add_rest(state: Column) -> Column:
        last = _once(state.bitwiseXOR(_little_endian(key, words * 4 + 1, 3)), _times_factor)
        return F.when(size % 4 > 0, last).otherwise(state)

    start = F.lit(SEED).bitwiseXOR(size.cast("long"))
    places = F.when(words > 0, F.sequence(F.lit(0), words - 1)).otherwise(F.array().cast("array<int>"))
    whole = _once(F.aggregate(places, start, add), add_rest)
    finished = _once(_once(whole, lambda h: _mixed(h, 13)), _times_factor)
    return _once(finished, lambda h: _mixed(h, 15))


def key_partition(key: Column, partitions: int) -> Column:
    """Partition of a topic with so many partitions to which clients send a key; null for a null key."""
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")
