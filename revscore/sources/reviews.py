"""Reading reviews and products in either layout and conforming them.

Two layouts exist: a relational one (``reviews``, ``products`` tables) and a
document-store export (``review_docs``, ``product_docs``). Both are conformed
to the same review columns so one scorer serves both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of the relational review table.
REVIEW_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("reviewer_name", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("review_time", T.IntegerType()),
    T.StructField("asin", T.StringType()),
    T.StructField("overall", T.DoubleType()),
])

# Declared schema of the relational product table.
PRODUCT_TABLE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
])

# Named fields of a review document and their types; other fields pass through.
REVIEW_DOCUMENT_FIELDS = {
    "_id": T.StringType(),
    "reviewerName": T.StringType(),
    "reviewText": T.StringType(),
    "summary": T.StringType(),
    "reviewTime": T.StringType(),
    "asin": T.StringType(),
    "overall": T.DoubleType(),
}

# Named fields of a product document; other fields pass through.
PRODUCT_DOCUMENT_FIELDS = {
    "_id": T.StringType(),
    "asin": T.StringType(),
    "title": T.StringType(),
    "description": T.StringType(),
}

CONFORMED_REVIEW_COLUMNS = ["id", "reviewer_name", "review_text", "title", "review_time",
                            "review_date_text", "asin", "overall"]


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns, casting each; a value that does not fit becomes null.

    A column missing from ``df`` is added as null.
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def conform_reviews(df: DataFrame) -> DataFrame:
    """Relational reviews in the common review columns (no date text in this layout)."""
    typed = conform_to_schema(df, REVIEW_TABLE_SCHEMA)
    return typed.select("id", "reviewer_name", "review_text", "title", "review_time",
                        F.lit(None).cast("string").alias("review_date_text"), "asin", "overall")


def conform_products(df: DataFrame, layout: str = "table") -> DataFrame:
    """Products as ``id, title, description`` (+ other fields for documents).

    ``layout="table"`` casts a relational product table to its declared
    schema; ``layout="documents"`` renames a product document's ``asin`` to
    ``id`` and keeps its other fields.
    """
    if layout == "documents":
        return read_products(df)
    return conform_to_schema(df, PRODUCT_TABLE_SCHEMA)


def read_review_table(spark: SparkSession, path: str, fmt: str = "parquet",
                      **options: str) -> DataFrame:
    """Read relational reviews from files and conform them to the declared schema."""
    return conform_reviews(spark.read.format(fmt).options(**options).load(path))


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, custom_schema: str | None = None,
              **options: str) -> DataFrame:
    """Scan a database table in parallel ranges of ``partition_column``.

    Without a partition column a JDBC scan is a single task; give one (with
    its bounds) for any table of size.
    """
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
             .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    if custom_schema:
        r = r.option("customSchema", custom_schema)
    return r.options(**options).load()


def _typed_fields(df: DataFrame, fields: dict[str, T.DataType]) -> list:
    out = []
    for name in df.columns:
        if name in fields:
            out.append(F.col(name).try_cast(fields[name]).alias(name))
        else:
            out.append(F.col(name))
    return out


def distinct_documents(docs: DataFrame, key: str = "_id") -> DataFrame:
    """One row per document id.

    Re-delivered documents repeat their whole row; the copy kept is the least
    row in value order, so the choice is the same under any partitioning.
    """
    others = [c for c in docs.columns if c != key]
    if not others:
        return docs.select(key).distinct()
    picked = docs.groupBy(key).agg(F.min(F.struct(*others)).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in others])


def conform_review_documents(docs: DataFrame) -> DataFrame:
    """Review documents with the common review names; other fields pass through."""
    typed = docs.select(*_typed_fields(docs, REVIEW_DOCUMENT_FIELDS))
    named = {
        "_id": "doc_id", "reviewerName": "reviewer_name", "reviewText": "review_text",
        "summary": "title", "reviewTime": "review_date_text",
    }
    front = [F.col(src).alias(dst) for src, dst in named.items()] + [F.col("asin"), F.col("overall")]
    rest = [c for c in typed.columns if c not in named and c not in ("asin", "overall")]
    order = ["doc_id", "reviewer_name", "review_text", "title", "review_date_text", "asin",
             "overall"]
    return typed.select(*front, *rest).select(*order, *rest)


def read_review_documents(docs: DataFrame) -> DataFrame:
    """Distinct review documents conformed to the common review columns."""
    return conform_review_documents(distinct_documents(docs))


def read_products(product_docs: DataFrame) -> DataFrame:
    """Product documents with ``id`` (the asin), title and description; others pass through."""
    typed = product_docs.select(*_typed_fields(product_docs, PRODUCT_DOCUMENT_FIELDS))
    rest = [c for c in typed.columns if c not in ("_id", "asin", "title", "description")]
    return typed.select("_id", F.col("asin").alias("id"), "title", "description", *rest)


def read_documents(spark: SparkSession, source: str, fmt: str = "json",
                   schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Scan a document collection: JSON-lines exports by default, or any
    document-store connector format available on the classpath (options such
    as a read preference pass through)."""
    r = spark.read.format(fmt).options(**options)
    if schema is not None:
        r = r.schema(schema)
    return r.load(source) if source else r.load()


# Reference SQL (DuckDB).
READ_REVIEW_TABLE_SQL = """
SELECT id, reviewer_name, review_text, title, review_time, NULL::VARCHAR AS review_date_text,
       asin, overall FROM reviews
"""

READ_PRODUCTS_SQL = """
SELECT _id, asin AS id, title, description, price, brand, categories, salesRank FROM product_docs
"""

READ_REVIEW_DOCUMENTS_SQL = """
SELECT _id AS doc_id, reviewerName AS reviewer_name, reviewText AS review_text, summary AS title,
       reviewTime AS review_date_text, asin, overall, reviewerID, helpful, unixReviewTime, style
FROM (SELECT DISTINCT ON (_id) * FROM review_docs ORDER BY _id)
"""
