"""One-permutation MinHash document fingerprints, using only built-in SQL functions.

Each shingle is hashed once. The top bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). An empty bin copies the first non-empty bin in its own probe
sequence (optimal densification; Shrivastava, 2017). Only a few low bits per bin are stored, and
the estimate is corrected for random collisions (b-bit MinHash; Li and König, 2010).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    concat,
    conv,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

_HASH_BITS = 62
_HASHED_PROBES = 16
_PACK_BITS = 32


@dataclass(frozen=True)
class Fingerprinter:
    """Builds ``bins * bits``-bit fingerprints from lower-cased ``shingle_words``-word shingles."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins < _PACK_BITS
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8)
        ):
            raise ValueError(
                "bins must be a power of two from 32, and bits 1, 2, 4 or 8"
            )

    def add_to(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add a binary fingerprint of each full text, overwriting ``output_col`` if it exists.

        Rows are processed independently, so duplicates are kept and empty input gives empty output.
        A text shorter than a shingle is treated as one shingle. Null, empty and blank texts all
        have the same fingerprint.
        """
        words = array_remove(split(lower(coalesce(text_col, lit(""))), r"\s+"), "")
        hashes = _let(
            transform(words, lambda word: xxhash64(word)), self._shingle_hashes
        )
        signature = _let(self._bin_minima(hashes), self._densified)
        return docs.withColumn(output_col, _let(signature, self._packed))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        chunk_bytes = _PACK_BITS // 8
        lsb_mask = sum(1 << shift for shift in range(0, _PACK_BITS, self.bits))

        def unpack(fingerprint: Column) -> Column:
            def decode_chunk(index: Column) -> Column:
                hex_digits = F.hex(
                    substring(fingerprint, index * chunk_bytes + 1, chunk_bytes)
                )
                return conv(hex_digits, 16, 10).cast("long")

            return transform(_range(self.bins * self.bits // _PACK_BITS), decode_chunk)

        def count_mismatches(xor_chunk: Column) -> Column:
            shifted = (shiftright(xor_chunk, shift) for shift in range(self.bits))
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(lsb_mask)
            )

        unpacked = (_let(left, unpack), _let(right, unpack))
        xor_chunks = zip_with(*unpacked, lambda a, b: a.bitwiseXOR(b))
        n_mismatches = aggregate(
            xor_chunks, lit(0), lambda acc, x: acc + count_mismatches(x)
        )
        estimate = 1 - n_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return _let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, words: Column) -> Column:
        """Hash each shingle to an even value. Odd values are reserved as empty-bin sentinels."""

        def hash_shingle(start: Column) -> Column:
            hashed = xxhash64(
                *(get(words, start + i) for i in range(self.shingle_words))
            )
            return hashed.bitwiseAND(2**_HASH_BITS - 2)

        last_start = greatest(size(words) - self.shingle_words, lit(0))
        return transform(sequence(lit(0), last_start), hash_shingle)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin.

        Each bin's upper bound is added as a sentinel. After one sort, each bin's first element is
        at index 0 or follows a sentinel. It is the bin's minimum, or its sentinel if it is empty.
        """
        bin_width = 2**_HASH_BITS // self.bins
        sentinels = sequence(lit(bin_width - 1), lit(2**_HASH_BITS - 1), lit(bin_width))

        def take_first_per_bin(ordered: Column) -> Column:
            return F.filter(
                ordered, lambda _, i: (i == 0) | (get(ordered, i - 1) % 2 == 1)
            )

        minima = _let(sort_array(concat(hashes, sentinels)), take_first_per_bin)
        return transform(minima, lambda value: when(value % 2 == 0, value))

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins from non-empty ones and return the low bits of every bin.

        A bin's probes are hashes of its index. If the first few all miss, as with very short texts,
        probing falls back to a random permutation of all bins, whose first non-empty bin is
        computed directly. Values are rehashed with the bin index so that random collisions are
        independent across bins that copy the same value.
        """

        def fill_bins(non_empty: Column) -> Column:
            def fill_bin(bin_min: Column, bin_id: Column) -> Column:
                probes = (
                    get(minima, F.hash(bin_id, lit(attempt)).bitwiseAND(self.bins - 1))
                    for attempt in range(_HASHED_PROBES)
                )
                ranked = transform(
                    non_empty,
                    lambda other: xxhash64(bin_id, other).bitwiseAND(-self.bins)
                    + other,
                )
                fallback_bin = array_min(ranked).bitwiseAND(self.bins - 1).cast("int")
                value = coalesce(bin_min, *probes, get(minima, fallback_bin))
                return xxhash64(value, bin_id).bitwiseAND(2**self.bits - 1)

            return transform(minima, fill_bin)

        bin_ids = F.filter(
            _range(self.bins), lambda bin_id: get(minima, bin_id).isNotNull()
        )
        return _let(bin_ids, fill_bins)

    def _packed(self, signature: Column) -> Column:
        chunk_bins = _PACK_BITS // self.bits

        def encode_chunk(index: Column) -> Column:
            values = F.slice(signature, index * chunk_bins + 1, chunk_bins)
            packed = aggregate(
                values, lit(0).cast("long"), lambda acc, x: acc * 2**self.bits + x
            )
            return lpad(F.hex(packed), _PACK_BITS // 4, "0")

        return unhex(
            array_join(transform(_range(self.bins // chunk_bins), encode_chunk), "")
        )


def _range(count: int) -> Column:
    return sequence(lit(0), lit(count - 1))


def _let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once per row. Used directly in a lambda, it would be recomputed per element."""
    return transform(array(value), lambda bound: body(bound))[0]
