"""Answer a stream of typed questions, up to each session's exit command."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from askwave.functions.messages import ANSWER_FIELDS
from askwave.operators import matching, transcripts
from askwave.plans.scratch import materialize
from askwave.session import get_shuffle_cleanup_session
from askwave.sources.index_store import load_index
from askwave.sources.keyed_table import KeyedTable
from askwave.sources.tables import TYPED_QUESTIONS
from askwave.streaming.runner import Pace, start


def answer_typed_stream(
    spark: SparkSession,
    typed_path: str,
    index_path: str,
    output: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Answer each line in the batch it arrives in, unless it follows an exit command in its session.

    Lines may arrive out of order. Each session's first exit is persisted so it survives restarts, and
    a late-arriving exit retracts the answers to the lines after it.
    """
    index = load_index(spark, index_path)
    answers_table = _get_answers_table(spark, output)
    exits_table = KeyedTable(spark, f"{output}/exits", key=["session_id"])

    def process_batch(batch: DataFrame, _: int) -> None:
        lines = materialize(
            transcripts.drop_blank_lines(batch),
            "lines",
            get_shuffle_cleanup_session(spark),
        )
        batch_exits = first_exits = transcripts.find_first_exits(lines)
        if exits_table.exists():
            first_exits = batch_exits.union(
                exits_table.read_matching(lines.select("session_id"))
            )
        first_exits = materialize(
            first_exits.groupBy("session_id").agg(F.min("exit").alias("exit")), "exits"
        )
        exit_updates = first_exits.join(batch_exits, "session_id", "left_semi")

        answered = matching.answer_questions(
            transcripts.filter_before_exits(lines, first_exits), index
        ).drop("text")
        answer_updates = matching.rescore(answered, index).withColumn(
            "is_withdrawn", lit(False)
        )
        if answers_table.exists():
            stored_answers = answers_table.read_matching(
                batch_exits.select("session_id")
            ).join(first_exits, "session_id")
            post_exit_answers = stored_answers.filter(
                ~col("is_withdrawn") & (transcripts.line_sort_key() > col("exit"))
            )
            retractions = post_exit_answers.select(
                "query_id", "session_id", "ts", lit(True).alias("is_withdrawn")
            )
            answer_updates = answer_updates.unionByName(
                retractions, allowMissingColumns=True
            )
        answers_table.merge(answer_updates)
        exits_table.merge(exit_updates)

    return start(
        TYPED_QUESTIONS.stream(spark, typed_path, pace.files_per_batch),
        output,
        process_batch,
        pace,
    )


def read_typed_answers(spark: SparkSession, output: str) -> DataFrame:
    """Return the answers as of the last batch, excluding retracted ones."""
    return (
        _get_answers_table(spark, output)
        .read()
        .filter(~col("is_withdrawn"))
        .select("query_id", "qa_id", *ANSWER_FIELDS)
    )


def _get_answers_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/answers", key=["query_id"])
