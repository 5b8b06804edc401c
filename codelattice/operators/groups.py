"""Apply a lightweight Python function per group, efficiently for large numbers of groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as plain tuples."""

    def to_list(column: pa.Array) -> list:
        # NumPy converts much faster, but would turn integers with nulls into floats.
        if column.null_count and not pa.types.is_string(column.type):
            return column.to_pylist()
        return column.to_numpy(zero_copy_only=False).tolist()

    for batch in batches:
        yield from zip(*map(to_list, batch.columns))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``function`` to each group and prepend the group keys to every output row.

    The function receives the non-key columns as an iterator of tuples sorted by ``order``, and
    yields tuples matching ``schema``. Unlike ``applyInPandas``, this does not load a whole group
    into memory or build a table per group, which would dominate the cost for a hundred-row group.
    ``tasks`` sets the number of partitions and defaults to the session's shuffle partitioning.
    """
    keyed_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    num_keys = len(keys)
    output_schema = StructType(
        keyed_df.schema.fields[:num_keys] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)
    get_key = itemgetter(slice(num_keys))
    get_values = itemgetter(slice(num_keys, None))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_rows(batches), get_key)
        output_rows = (
            key + row
            for key, group in groups
            for row in function(map(get_values, group))
        )
        for chunk in batched(output_rows, _BATCH_ROWS):
            arrays = list(map(pa.array, zip(*chunk), arrow_schema.types))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    partitioned_df = (
        keyed_df.repartition(tasks, *keys) if tasks else keyed_df.repartition(*keys)
    )
    return partitioned_df.sortWithinPartitions(*keys, *order).mapInArrow(
        process_partition, output_schema
    )
