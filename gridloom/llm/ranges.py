"""Range partitioning as a column expression, so partitions stay stable across passes over a table.

`repartitionByRange` resamples its boundaries on every run, and a window cannot use its partitions
without another shuffle. This module samples the boundaries once and embeds them in an expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_set,
    from_json,
    get,
    lit,
    pmod,
    size,
    sort_array,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from gridloom.plans.limits import shuffle_partitions

# Ranges are hash-partitioned across tasks, so an even load needs several ranges per task.
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 8


@dataclass(frozen=True)
class KeyRanges:
    """Ranges of a sortable key, numbered 0 to `last`. Range r + 1 starts at key `borders[r]`."""

    borders: Column
    last: int

    def number_of(self, key: Column) -> Column:
        """Return the index of the range containing `key`, using binary search."""

        def search_step(index: Column, step: Column) -> Column:
            can_advance = get(self.borders, index + step - 1) <= key
            return when(can_advance, index + step).otherwise(index)

        steps = [2**bit for bit in reversed(range(max(self.last.bit_length(), 1)))]
        return aggregate(lit(steps), lit(0), search_step)


def compute_key_ranges(df: DataFrame, key: Column, row_count: int) -> KeyRanges:
    """Split the keys of `df` into balanced ranges, using a hash sample of a few keys per range."""
    sample_size = (
        shuffle_partitions(df.sparkSession) * _RANGES_PER_TASK * _SAMPLES_PER_RANGE
    )
    keys = df.select(key.alias("key"))
    sample = keys.filter(
        pmod(xxhash64("key"), lit(max(row_count // sample_size, 1))) == 0
    )
    sorted_keys = sort_array(collect_set("key"))
    bounds = F.filter(sorted_keys, lambda _, i: (i + 1) % _SAMPLES_PER_RANGE == 0)
    bounds_json, count = sample.select(to_json(bounds), size(bounds)).first()
    return KeyRanges(
        from_json(lit(bounds_json), ArrayType(keys.schema["key"].dataType)), count
    )
