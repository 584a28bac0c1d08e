"""Find reclaimable storage in a store. Deletion is left to the store's owner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit, regexp_extract, substr

from courtform.models.catalog import MODELS
from courtform.operators.frames import create_local_df
from courtform.schemas import build_schema
from courtform.sources.store import FOLDER_PATTERN, Store


def find_unused_folders(store: Store) -> DataFrame:
    """Return the folders not referenced by any table or saved model, with file and byte counts.

    These are orphaned by table overwrites, compactions and interrupted jobs. A running job may
    still be reading or writing one of them; ``last_written`` helps to rule that out. Published
    exports, store metadata and streaming checkpoints are never listed.
    """
    listing = store.spark.read.load(store.root, "binaryFile", recursiveFileLookup=True)
    relative_path = substr("path", lit(len(store.root) + 2))
    table_name, folder = (
        regexp_extract(relative_path, f"^({FOLDER_PATTERN})/", group)
        for group in (2, 1)
    )
    files = listing.withColumns(
        {"table_name": table_name, "folder": concat(lit(f"{store.root}/"), folder)}
    ).filter("table_name != ''")

    # Metadata is read after the file listing, so a folder committed in between is not reported.
    table_names = [
        row.table_name for row in files.select("table_name").distinct().collect()
    ]
    active_folders = (
        [folder] for table_name in table_names for folder in store.folders(table_name)
    )
    active_df = create_local_df(store.spark, active_folders, build_schema(["folder"]))
    folder_stats = files.groupBy("table_name", "folder").agg(
        count("*").alias("files"),
        F.sum("length").alias("bytes"),
        F.max("modificationTime").alias("last_written"),
    )
    unused_df = folder_stats.join(
        active_df.union(store.read(MODELS).select("files")), "folder", "left_anti"
    )
    return unused_df.select(*folder_stats.columns)
