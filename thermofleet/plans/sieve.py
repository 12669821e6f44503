"""Bloom filter for separating out rows that cannot match before a join shuffles them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.names import quoted

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
_MOST_BLOCKS = 250_000

# A key's hash selects one word in its block and three bits in that word.
_WORD_INDEX_SQL = f"int(pmod(_hash, {_WORDS_PER_BLOCK}))"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (3, 9, 15)
)


class KeyBloomFilter:
    """A Bloom filter sized for about ``count`` keys, stored as a broadcast bitset of up to 16 MB.

    It matches every row whose key is in ``keys``, including null keys, plus some false positives.
    The false positive rate rises once it is over capacity, so an exact join must always follow.
    """

    def __init__(self, keys: DataFrame, count: int) -> None:
        self._columns = [quoted(column) for column in keys.columns]
        self._blocks = min(count // _KEYS_PER_BLOCK + 1, _MOST_BLOCKS)
        word_exprs = (
            f"bit_or(IF({_WORD_INDEX_SQL} = {i}, {_BIT_MASK_SQL}, 0))"
            for i in range(_WORDS_PER_BLOCK)
        )
        keys_by_block = self._hashed(keys).repartition("_block").groupBy("_block")
        self._table = keys_by_block.agg(
            F.expr(f"array({', '.join(word_exprs)}) AS _words")
        )

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may match a key. Key column types must match those of the filter."""
        return self._sifted(rows, caught=True)

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows that definitely match no key."""
        return self._sifted(rows, caught=False)

    def _sifted(self, rows: DataFrame, caught: bool) -> DataFrame:
        might_contain = F.expr(
            f"(_words[{_WORD_INDEX_SQL}] & ({_BIT_MASK_SQL})) <=> ({_BIT_MASK_SQL})"
        )
        joined_df = self._hashed(rows).join(F.broadcast(self._table), "_block", "left")
        return joined_df.filter(might_contain == caught).drop(
            "_hash", "_block", "_words"
        )

    def _hashed(self, rows: DataFrame) -> DataFrame:
        block_index = F.pmod(F.shiftright("_hash", 21), F.lit(self._blocks))
        return rows.withColumn("_hash", F.xxhash64(*self._columns)).withColumn(
            "_block", block_index
        )
