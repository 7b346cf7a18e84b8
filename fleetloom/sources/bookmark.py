"""A persistent job bookmark that tracks processed files, so that each run reads only new ones."""

from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from fleetloom.sources.parquet import read_by_schema
from fleetloom.storage.files import Folder
from fleetloom.storage.partitioned import list_file_history
from fleetloom.storage.workspace import unique_name

# Maximum number of file paths to inline in a scan's IN filter.
MAX_NAMED_FILES = 10_000

# Compact the confirmed claims' file lists above this count, so that a run doesn't read one list per previous run.
CLAIMS_PER_MERGE = 50

_LIST_SCHEMA = (
    "claimed_file string, modified bigint, source int, root string, location string"
)


@dataclass(frozen=True)
class FileClaim:
    """The ``files`` claimed by one run. They only count as processed once the claim is confirmed."""

    name: str
    files: DataFrame

    def narrow(self, scan_df: DataFrame) -> DataFrame:
        """Filter a file scan to the claimed files. Spark prunes the other files without opening them.

        A claim too large for an IN filter uses a semi join instead, which only prunes files older than its oldest file.
        """
        claimed_files = self.files.take(MAX_NAMED_FILES + 1)
        if len(claimed_files) <= MAX_NAMED_FILES:
            # The paths are percent-encoded, so only single quotes need escaping.
            literals = ", ".join(
                "'" + row.claimed_file.replace("'", "\\'") + "'"
                for row in claimed_files
            )
            return scan_df.filter(
                f"_metadata.file_path IN ({literals})" if claimed_files else "false"
            )
        recent_df = scan_df.filter(
            _file_modified_micros() >= self.files.agg(F.min("modified")).first()[0]
        )
        is_claimed = scan_df.metadataColumn("_metadata")["file_path"] == col(
            "claimed_file"
        )
        return recent_df.join(
            self.files.select("claimed_file"), is_claimed, "left_semi"
        )

    def read_parquet(self) -> list[tuple[int, DataFrame]]:
        """Read the claimed files, grouped by compatible schema, as (source folder index, DataFrame) pairs."""
        files = sorted(
            self.files.dropna(subset="root")
            .select("source", "root", "modified", "location")
            .collect()
        )
        return [
            (source, df)
            for (source, root), group in groupby(files, lambda file: file[:2])
            for df in read_by_schema(
                self.files.sparkSession, root, [file.location for file in group]
            )
        ]


class Bookmark:
    """A bookmark stored under ``path``. Files are keyed by path and modification time, so a resent file counts as new.

    Unlike a streaming checkpoint, it gives the run after a failure both the pending and the new files as a single load.
    This matters for jobs that deduplicate within a load or overwrite their target with it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def claim(self, *folders: str) -> FileClaim | None:
        """Claim the files under ``folders`` that are in no confirmed claim, if there are any. No data file is opened.

        Rows keep their processed status when maintenance rewrites their partition. The first claim reads the folders'
        current state. Later claims skip files that only contain rewritten rows, and read an unprocessed file that was
        replaced from its retained copy.
        """
        histories = (
            list_file_history(self._spark, path).withColumn("source", lit(i))
            for i, path in enumerate(folders)
        )
        new_df = reduce(DataFrame.union, histories).withColumnRenamed(
            "uri", "claimed_file"
        )
        if confirmed := self._folder.names("confirmed"):
            new_df = new_df.filter("NOT carries_on").join(
                self._processed(confirmed), ["claimed_file", "modified"], "anti"
            )
        else:
            new_df = new_df.withColumn("root", when(~col("replaced"), col("root")))
        if new_df.isEmpty():
            return None
        name = unique_name("load")
        new_df.hint("rebalance").write.parquet(self._folder.locate(f"claims/{name}"))
        return FileClaim(name, self._read(f"claims/{name}"))

    def open_claims(self) -> list[str]:
        """Return the names of the unconfirmed claims."""
        return sorted(
            set(self._folder.names("claims")) - set(self._folder.names("confirmed"))
        )

    def confirm(self, name: str) -> None:
        """Mark the files of the named claim as processed."""
        self._folder.write_text(f"confirmed/{name}", "")

    def _processed(self, confirmed: list[str]) -> DataFrame:
        """Return the confirmed claims' files. A manifest in ``merges`` names a compacted list and the claims it covers."""
        list_paths = {f"claims/{name}" for name in confirmed}
        for manifest in self._folder.names("merges")[-1:]:
            merged_path, *merged_claims = self._folder.read_text(
                f"merges/{manifest}"
            ).split()
            list_paths = list_paths - {f"claims/{name}" for name in merged_claims} | {
                merged_path
            }
        if len(list_paths) > CLAIMS_PER_MERGE:
            merged_path = f"merged/{unique_name('list')}"
            self._read(*list_paths).hint("rebalance").write.parquet(
                self._folder.locate(merged_path)
            )
            self._folder.write_text(
                f"merges/{len(confirmed):010d}", "\n".join([merged_path, *confirmed])
            )
        return self._read(*list_paths)

    def _read(self, *list_paths: str) -> DataFrame:
        return self._spark.read.schema(_LIST_SCHEMA).parquet(
            *map(self._folder.locate, list_paths)
        )


def _file_modified_micros() -> Column:
    return unix_micros("_metadata.file_modification_time")
