"""Training sequences from raw documents, in five stages.

``STAGES`` lists each stage's name and function. A function takes the session,
the documents that the stage before kept and the folder of input tables. All
but the last return documents with the same columns; the last returns packed
sequences. ``run`` writes each stage's result to the shared work folder and
hands it to the next one. Each stage begins by removing the work tables of the
one before, so their disk space is free again. Ids may be null or repeated:
stages tell documents apart by a number of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.line_dedup import without_repeated_lines
from railpulse.llm.mixing import in_mixed_order, mixed
from railpulse.llm.near_duplicates import near_duplicates
from railpulse.llm.packing import packed
from railpulse.llm.tables import noted_tables, read, remove_tables, stored
from railpulse.llm.toxicity import REJECTED_SCORE, label_model, toxicity

ROW = "_row"

#: Work tables of the stage that ran last.
_left: list[str] = []

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _stage(last: bool = False) -> Callable[[Stage], Stage]:
    """A stage that first removes the work tables of the one before, whose result has been written by then.

    Tables that the documents still read from stay, as do those of the last stage, whose result may be read at any time.
    """

    def freeing(stage: Stage) -> Stage:
        @wraps(stage)
        def begin(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
            needed = docs.inputFiles() if _left else []
            remove_tables(spark, [folder for folder in _left if not any(f"{folder}/" in file for file in needed)])
            with noted_tables() as made:
                found = stage(spark, docs, sf_dir)
            _left[:] = [] if last else made
            return found

        return begin

    return freeing


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a unique number each, written so that it never changes."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


@_stage()
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, doesn't reject."""
    scored = toxicity(docs, label_model(docs, read(spark, sf_dir, "labels")), name="_toxicity")
    return scored.where(F.col("_toxicity") < REJECTED_SCORE).select(*docs.columns)


@_stage()
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier one."""
    return without_repeated_lines(_numbered(docs), ROW).drop(ROW)


@_stage()
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    rows = _numbered(docs)
    kept = near_duplicates(rows, ROW).where("kept").select(ROW)
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)


@_stage()
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of a mix that favours small sources."""
    rows = _numbered(docs)
    return in_mixed_order(rows, mixed(rows, id_col=ROW), ROW).drop(ROW)


@_stage(last=True)
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in sequences of 4096 tokens."""
    return packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
