"""Data quality checks that locate bad order data and measure its impact on totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.sales.cleaning import REQUIRED_COLUMNS
from tallywatch.sales.summaries import MARKET_KEYS
from tallywatch.sources.csv_files import compatible_type_mask, narrowest_type_name
from tallywatch.sources.order_files import (
    ORDER_COLUMNS,
    split_order_lines,
    cast_to_schema,
)
from tallywatch.storage import checkpoint


def csv_file_quality(lines: DataFrame) -> DataFrame:
    """Count the records that cleaning removes from each archived file, by the first rule they fail."""
    rules = {f"no_{name}": F.col(name).isNull() for name in REQUIRED_COLUMNS}
    rules["bad_quantity"] = F.col("quantity").isNull() | (F.col("quantity") <= 0)
    status = F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in rules.items()),
        F.lit("clean_count"),
    )
    validated_df = cast_to_schema(split_order_lines(lines)).withColumn(
        "verdict", F.when(F.col("is_record"), status)
    )
    return validated_df.groupBy("file_name").agg(
        F.count("verdict").alias("raw_count"),
        *(
            F.count_if(F.col("verdict") == name).alias(name)
            for name in [*rules, "clean_count"]
        ),
        F.count_if(
            (F.col("verdict") == "clean_count") & F.col("unit_price").isNull()
        ).alias("unpriced_count"),
    )


def csv_column_types(lines: DataFrame) -> DataFrame:
    """Infer each column's type per archived file and across all files to locate schema drift."""
    fields = split_order_lines(lines)
    type_masks = fields.withColumns(
        {name: compatible_type_mask(F.col(name)) for name in ORDER_COLUMNS}
    )
    file_stats = checkpoint(
        type_masks.groupBy("file_name").agg(
            F.count_if("is_record").alias("records"),
            *(
                F.struct(F.bit_and(c).alias("fits"), F.count(c).alias("values")).alias(
                    c
                )
                for c in ORDER_COLUMNS
            ),
        )
    )
    folder_types = file_stats.agg(
        *(
            narrowest_type_name(F.bit_and(f"{name}.fits")).alias(name)
            for name in ORDER_COLUMNS
        )
    ).first()
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            narrowest_type_name(F.col(f"{name}.fits")).alias("file_type"),
            F.lit(folder_types[name]).alias("folder_type"),
            F.col(f"{name}.values").alias("value_count"),
            (F.col("records") - F.col(f"{name}.values")).alias("null_count"),
        )
        for name in ORDER_COLUMNS
    ]
    return file_stats.select("file_name", F.inline(F.array(*profiles)))


def duplicate_order_audit(clean_df: DataFrame) -> DataFrame:
    """Count duplicate order lines and the excess revenue they contribute, per region and category."""
    distinct_lines = clean_df.groupBy(*ORDER_COLUMNS, "total_amount").agg(
        F.count("*").alias("copies")
    )
    n_duplicates = F.col("copies") - 1
    amount = F.coalesce("total_amount", F.lit(0.0))
    return distinct_lines.groupBy(*MARKET_KEYS).agg(
        F.sum("copies").alias("clean_rows"),
        F.sum(n_duplicates).alias("surplus_rows"),
        F.sum(F.when(n_duplicates > 0, n_duplicates * amount).otherwise(0.0)).alias(
            "surplus_revenue"
        ),
        F.sum(amount).alias("distinct_revenue"),
    )


def spelling_variants(clean_df: DataFrame) -> DataFrame:
    """Find region and category names that differ from a more common one only in case or surrounding spaces.

    The summaries treat each variant as a separate group, so ``revenue`` is the amount missing from
    their totals for ``usual_spelling``.
    """
    aggs = [F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")]
    markets = clean_df.groupBy(*MARKET_KEYS).agg(
        F.count("*").alias("lines"), F.sum("total_amount").alias("revenue")
    )
    unpivoted_df = markets.unpivot(
        ["lines", "revenue"], list(MARKET_KEYS), "column_name", "spelling"
    )
    spellings = unpivoted_df.groupBy("column_name", "spelling").agg(*aggs)
    window = Window.partitionBy("column_name", F.lower(F.trim("spelling"))).orderBy(
        F.desc("lines"), "spelling"
    )
    canonical_spelling = F.first("spelling").over(window).alias("usual_spelling")
    variants = spellings.select(
        "column_name", "spelling", canonical_spelling, "lines", "revenue"
    )
    return variants.where(F.col("spelling") != F.col("usual_spelling"))
