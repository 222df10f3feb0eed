"""Order MinHash: fingerprints whose likeness follows edit distance, in built-in functions only.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance",
Bioinformatics 2019. Each k-mer is numbered by how often it occurred before, so repeats count. For
each of several hash functions, the few k-mers of least hash are put back into the order of the
text, and that tuple is hashed. Two texts agree in it only if they share those k-mers in that order.

The hash functions are rotations of one ring of hashes. The least k-mers under each are thus the
ones that follow its starting point on the ring, and a single sort serves all of them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegstack.functions.binding import let
from kegstack.llm.columns import count_below

# A k-mer is one bigint: its hash in the high half and its position in the low half.
_POSITION_MASK = (1 << 32) - 1
_HASH_MASK = ~_POSITION_MASK
_HEX_DIGITS = 8


@dataclass(frozen=True)
class OrderMinHash:
    """A k-mer is ``k`` consecutive matches of ``unit``: words, or characters with ``(?s).``.

    A fingerprint has ``tuples`` hashes, each of ``tuple_size`` k-mers. One k-mer starts at every
    unit, so the last ones are shorter, and a text with too few gives all it has.
    """

    k: int = 2
    tuple_size: int = 2
    tuples: int = 64
    unit: str = r"\S+"


def fingerprint(text: Column, scheme: OrderMinHash = OrderMinHash()) -> Column:
    """The fingerprint of a whole text, as eight hex digits per tuple.

    Null, empty and blank texts share one fingerprint.
    """
    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(scheme.unit), 0)
    kmers = let(units, lambda bound: _sorted_kmers(bound, scheme.k))
    ring = let(kmers, _build_hash_ring)
    return let(ring, lambda bound: F.array_join(_tuple_hashes(bound, scheme), ""))


def fingerprint_similarity(
    left: Column, right: Column, scheme: OrderMinHash = OrderMinHash()
) -> Column:
    """The share of tuples in which two fingerprints agree, from 0 to 1."""

    def share(both: Column) -> Column:
        def agree(at: Column) -> Column:
            return F.substring(both[0], at, size) == F.substring(both[1], at, size)

        size = F.lit(_HEX_DIGITS)
        places = F.sequence(F.lit(1), F.lit(scheme.tuples * _HEX_DIGITS), size)
        return F.size(F.filter(places, agree)) / scheme.tuples

    return let(F.array(left.cast("binary"), right.cast("binary")), share)


def with_fingerprints(
    documents: DataFrame, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add the ``fingerprint`` of each ``text``, in place of any column of that name.

    Each row is treated alone, whatever its id, and nothing is shuffled. A null text counts as
    empty, and equal texts get equal fingerprints.
    """
    return documents.withColumn("fingerprint", fingerprint(F.col("text"), scheme))


def _sorted_kmers(units: Column, k: int) -> Column:
    """Sorted so that the occurrences of a k-mer stand together, in the order of the text."""

    def kmer(first: Column, position: Column) -> Column:
        others = (F.get(units, position + step) for step in range(1, k))
        return F.xxhash64(first, *others).bitwiseAND(_HASH_MASK).bitwiseOR(position)

    return F.sort_array(F.transform(units, kmer))


def _build_hash_ring(kmers: Column) -> Column:
    """Hash each k-mer together with its occurrence number, and sort by that hash."""

    def renumber(kmer: Column, place: Column) -> Column:
        spelling = kmer.bitwiseAND(_HASH_MASK)
        is_repeat = F.get(kmers, place - 1) >= spelling
        occurrence = F.when(is_repeat, place - count_below(kmers, spelling)).otherwise(
            0
        )
        numbered = F.xxhash64(spelling, occurrence).bitwiseAND(_HASH_MASK)
        return numbered.bitwiseOR(kmer.bitwiseAND(_POSITION_MASK))

    return F.sort_array(F.transform(kmers, renumber))


def _tuple_hashes(ring: Column, scheme: OrderMinHash) -> Column:
    def first_after(turn: Column) -> Column:
        origin = turn.cast("bigint") * ((1 << 32) // scheme.tuples)
        return let(F.shiftleft(origin, 32), lambda bound: count_below(ring, bound))

    def position_first(kmer: Column) -> Column:
        return F.shiftleft(kmer, 32).bitwiseOR(F.shiftrightunsigned(kmer, 32))

    def tuple_hash(first: Column) -> Column:
        least = [
            F.when(
                F.size(ring) > step, position_first(ring[(first + step) % F.size(ring)])
            )
            for step in range(scheme.tuple_size)
        ]
        in_text_order = F.sort_array(F.array(*least))
        hashed = F.xxhash64(
            F.transform(in_text_order, lambda kmer: F.shiftleft(kmer, 32))
        )
        # With the high half set, the hex form keeps the leading zeros of the low half.
        return F.substring(
            F.hex(hashed.bitwiseOR(_HASH_MASK)), _HEX_DIGITS + 1, _HEX_DIGITS
        )

    turns = F.sequence(F.lit(0), F.lit(scheme.tuples - 1))
    return F.transform(F.transform(turns, first_after), tuple_hash)
