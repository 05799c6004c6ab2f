"""Join a lookup table of results or settings to a DataFrame with arbitrary column names."""

import uuid

from pyspark.sql import Column, DataFrame


def with_lookup(df: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left-join ``lookup`` on its unique first column. Its other columns replace same-named columns in ``df``.

    A null key matches nothing; wrap it in a struct for a null-safe join. Unless ``lookup`` has a broadcast hint,
    it should be materialized so that adaptive query execution can split skewed partitions.
    """
    join_key = f"key_{uuid.uuid4().hex}"
    columns = lookup.columns[1:]
    return (
        df.withColumn(join_key, key)
        .drop(*columns)
        .join(lookup.toDF(join_key, *columns), join_key, "left")
        .drop(join_key)
    )
