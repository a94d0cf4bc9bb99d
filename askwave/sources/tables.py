"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from askwave.sources.storage import StoragePath


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory with a fixed schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under the input data directory."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from the input data directory."""
        return self.read(spark, self.path(data_dir))

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the files that land in ``path``, oldest first."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if StoragePath(spark, path).is_file():
            # The streaming file source requires a directory or a glob, so match the single file with a glob.
            parent, separator, file_name = path.rpartition("/")
            path = f"{parent}{separator}{{{file_name}}}"
        return reader.parquet(path)


QA_PAIRS = InputTable(
    "qa_pairs",
    "qa_id bigint, question string, answer string, link string, topic string",
)
QA_EDITS = InputTable(
    "qa_edits",
    "edit_id bigint, qa_id bigint, ts timestamp, is_deleted boolean, "
    "question string, answer string, link string, topic string",
)
QA_FILES = InputTable("qa_files", "path string, content string")
TYPED_QUESTIONS = InputTable(
    "typed_questions", "query_id bigint, session_id bigint, ts timestamp, text string"
)
TRANSCRIPTS = InputTable(
    "transcripts", "query_id bigint, recording_id bigint, ts timestamp, text string"
)
FALLBACK_REPLIES = InputTable(
    "fallback_replies",
    "reply_id bigint, query_id bigint, ts timestamp, reply string, error string",
)
PAGE_LINKS = InputTable("page_links", "src string, dst string")
EDGE_LINES = InputTable("edge_lines", "line_id bigint, line string")
SOURCE_PAGES = InputTable("source_pages", "source_page string")
AUDIO_PACKETS = InputTable(
    "audio_packets",
    "recording_id bigint, seq bigint, ts timestamp, sender string, payload binary",
)
WAV_FILES = InputTable("wav_files", "path string, recording_id bigint, content binary")
RECOGNIZER_RESULTS = InputTable(
    "recognizer_results",
    "result_id bigint, file_md5 string, language string, text string, error string",
)
MODEL_RESULTS = InputTable(
    "model_results", "result_id bigint, prompt string, reply string, error string"
)
SPEECH_RESULTS = InputTable(
    "speech_results",
    "result_id bigint, text string, language string, audio binary, error string",
)

# Below this many input bytes per core, Spark's default partitioning leaves cores idle.
SMALL_SCAN_BYTES = 8 << 20


def get_input_size_bytes(rows: DataFrame) -> int:
    """Return the estimated total size in bytes of the source tables in the logical plan of ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast_threshold(table: DataFrame) -> bool:
    """Return whether a materialized table is within Spark's automatic broadcast join threshold."""
    return (
        get_input_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if get_input_size_bytes(df) < n_cores * SMALL_SCAN_BYTES
        else df
    )
