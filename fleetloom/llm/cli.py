"""Prepare a corpus for training. Each command reads Parquet and writes a new Parquet folder, so they can be chained."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetloom.llm import mixing, pii, quality, recipe, toxicity
from fleetloom.llm.corpus import apply_preserving_columns
from fleetloom.llm.decontamination import find_contamination
from fleetloom.llm.examples import MAX_EXAMPLES
from fleetloom.llm.line_dedup import LshBanding, dedupe_lines
from fleetloom.llm.near_dedup import BottomKSketcher, drop_near_duplicates
from fleetloom.llm.neighbours import nearest
from fleetloom.llm.pii_examples import generate_synthetic_examples
from fleetloom.llm.secret_scan import find_secrets
from fleetloom.llm.spans import redact
from fleetloom.llm.substring_dedup import remove_repeats
from fleetloom.session import build_session

Arguments = argparse.Namespace
Command = Callable[[SparkSession, DataFrame, Arguments], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, then start Spark and write the command's result. Fails if the output already exists."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"fleetloom {args.command}")
    args.run(spark, spark.read.parquet(args.source), args).write.parquet(
        args.output, mode="errorifexists"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m fleetloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str,
        handler: Command,
        source_help: str = "rows of doc_id and text",
        **extra_inputs: str,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option, help_text in {
            "source": source_help,
            **extra_inputs,
            "output": "new folder for the result",
        }.items():
            command.add_argument(f"--{option}", required=True, help=help_text)
        return command

    def add_option(
        command: argparse.ArgumentParser, option: str, default: float, help_text: str
    ) -> None:
        command.add_argument(
            option,
            type=type(default),
            default=default,
            help=f"{help_text}; default: %(default)s",
        )

    def add_classifier_command(
        name: str, handler: Command, labels_help: str
    ) -> argparse.ArgumentParser:
        command = add_command(name, handler, labels=labels_help)
        command.add_argument(
            "--labelled",
            help="the documents that the labels refer to; default: the source",
        )
        add_option(
            command,
            "--max-examples",
            MAX_EXAMPLES,
            "most labelled documents to learn from",
        )
        return command

    command = add_command("redact", _redact)
    command.add_argument(
        "--annotated",
        help="documents with spans of personal data; default: made-up sentences",
    )

    command = add_classifier_command(
        "drop-toxic", _drop_toxic, "rows of doc_id and toxic, 0 or 1"
    )
    add_option(
        command,
        "--toxic-from",
        recipe.TOXICITY_THRESHOLD,
        "probability from which a document goes",
    )

    command = add_classifier_command(
        "select-quality", _select_quality, "rows of doc_id and an integer grade"
    )
    command.add_argument(
        "--grade", default="quality", help="column of the grades; default: %(default)s"
    )
    add_option(command, "--min-grade", 1, "lowest grade to keep")
    add_option(
        command, "--min-probability", 0.5, "how likely a document must reach that grade"
    )

    command = add_command("dedupe-lines", _dedupe_lines)
    add_option(
        command,
        "--threshold",
        LshBanding.threshold,
        "Jaccard similarity that links two lines",
    )
    add_option(
        command,
        "--rows",
        LshBanding.rows,
        "hashes in a band; fewer suit a lower threshold",
    )

    command = add_command("dedupe", _dedupe)
    add_option(
        command,
        "--threshold",
        BottomKSketcher.threshold,
        "Jaccard similarity that links two documents",
    )
    add_option(
        command, "--shingle-words", BottomKSketcher.shingle_words, "words in a shingle"
    )

    add_option(
        add_command("cut-repeats", _dedupe_substrings),
        "--window",
        50,
        "fewest words of a repeated passage",
    )

    command = add_command(
        "decontaminate", _decontaminate, benchmark="rows of item_id and the fields"
    )
    command.add_argument(
        "--fields",
        nargs="+",
        default=["text"],
        help="such as question and answer; default: text",
    )
    add_option(command, "--window", 10, "consecutive words that give an item away")

    command = add_command(
        "nearest",
        _find_nearest,
        "rows of vec_id and embedding",
        queries="rows like those of the source",
    )
    add_option(command, "--neighbours", 20, "how many to find for each query")

    command = add_command(
        "mix",
        _mix,
        "rows of doc_id, text and source",
        weights="rows of source and weight",
    )
    add_option(
        command, "--budget-share", 1.0, "size of the mix as a multiple of the corpus"
    )
    add_option(command, "--max-epochs", recipe.MAX_EPOCHS, "most copies of a document")
    add_option(command, "--seed", 0, "decides which documents fill a part of an epoch")
    return parser


def _redact(spark: SparkSession, docs: DataFrame, args: Arguments) -> DataFrame:
    """Replace PII and credentials with a placeholder for their type, such as [EMAIL]."""
    model = pii.train(
        spark.read.parquet(args.annotated)
        if args.annotated
        else generate_synthetic_examples(spark)
    )
    return redact(
        docs,
        pii.find_pii(docs, model).unionByName(
            find_secrets(docs), allowMissingColumns=True
        ),
    )


def _read_training_data(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(args.labelled or args.source), spark.read.parquet(
        args.labels
    )


def _drop_toxic(spark: SparkSession, docs: DataFrame, args: Arguments) -> DataFrame:
    """Drop documents that a compression-based classifier scores as toxic."""
    model = toxicity.train(*_read_training_data(spark, args), args.max_examples)
    is_non_toxic = col("score") < args.toxic_from
    return apply_preserving_columns(
        docs, lambda df: toxicity.score_toxicity(df, model).filter(is_non_toxic)
    )


def _select_quality(spark: SparkSession, docs: DataFrame, args: Arguments) -> DataFrame:
    """Keep documents that are likely to meet a minimum quality grade."""
    model = quality.train(
        *_read_training_data(spark, args), args.grade, args.max_examples
    )

    def filter_by_quality(df: DataFrame) -> DataFrame:
        return quality.grade_quality(
            df, model, args.min_grade, args.min_probability
        ).filter("selected")

    return apply_preserving_columns(docs, filter_by_quality)


def _dedupe_lines(spark: SparkSession, docs: DataFrame, args: Arguments) -> DataFrame:
    """Remove near-duplicate lines, keeping the first of each group."""
    return dedupe_lines(docs, LshBanding(threshold=args.threshold, rows=args.rows))


def _dedupe(spark: SparkSession, docs: DataFrame, args: Arguments) -> DataFrame:
    """Remove near-duplicate documents, keeping the first of each group."""
    return drop_near_duplicates(
        docs, BottomKSketcher(args.shingle_words, args.threshold)
    )


def _dedupe_substrings(
    spark: SparkSession, docs: DataFrame, args: Arguments
) -> DataFrame:
    """Remove every occurrence of long passages that appear more than once."""
    return remove_repeats(docs, args.window)


def _decontaminate(spark: SparkSession, docs: DataFrame, args: Arguments) -> DataFrame:
    """Drop documents that contain benchmark text."""
    benchmark_df = spark.read.parquet(args.benchmark)

    def drop_contaminated(df: DataFrame) -> DataFrame:
        return find_contamination(df, benchmark_df, args.fields, args.window).filter(
            "n_hit = 0"
        )

    return apply_preserving_columns(docs, drop_contaminated)


def _find_nearest(
    spark: SparkSession, vectors: DataFrame, args: Arguments
) -> DataFrame:
    """Find each query's nearest neighbours by maximum inner product."""
    return nearest(spark.read.parquet(args.queries), vectors, args.neighbours)


def _mix(spark: SparkSession, docs: DataFrame, args: Arguments) -> DataFrame:
    """Upsample and downsample documents to split a word budget across sources by weight."""
    plan = mixing.plan_mix(
        docs,
        spark.read.parquet(args.weights),
        args.budget_share,
        args.max_epochs,
        seed=args.seed,
    )
    return mixing.apply_mix(docs, plan)
