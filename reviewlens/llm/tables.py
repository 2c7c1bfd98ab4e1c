"""Corpus table definitions with the columns the operators require. Extra columns are passed through."""

from pyspark.sql.types import ArrayType, FloatType, StructType

from reviewlens.sources.tables import Table

DOCUMENTS = Table("documents", StructType().add("doc_id", "long").add("text", "string"))
PAGES = Table(
    "pages",
    StructType().add("page_id", "long").add("url", "string").add("html", "string"),
)
EMBEDDINGS = Table(
    "embeddings",
    StructType().add("vec_id", "long").add("embedding", ArrayType(FloatType())),
)
LABELS = Table(
    "labels",
    StructType().add("doc_id", "long").add("quality", "long").add("toxic", "long"),
    ("quality", "toxic"),
)
