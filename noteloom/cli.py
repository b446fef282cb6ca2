"""Command-line interface: `noteloom JOB DATA_DIR [options]` runs a job, a search or SQL."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from noteloom.functions.embedders import Embedder, HashingEmbedder
from noteloom.functions.hosted_embedder import HostedEmbedder
from noteloom.functions.tokenizers import (
    CHUNK_TOKENS,
    DEFAULT_SPLIT_PATTERN,
    BytePairTokenizer,
    WordTokenizer,
)
from noteloom.operators.learning.topics import TOPIC_MODEL, TopicEmbedder
from noteloom.operators.search import adaptive
from noteloom.operators.search.adaptive import (
    DEFAULT_THRESHOLD_SCHEDULE,
    ThresholdSchedule,
)
from noteloom.operators.search.exact import Corpus, register_match_function
from noteloom.operators.search.requests import MAX_RESULTS, MIN_RESULTS, embed_questions
from noteloom.operators.sections import DEFAULT_EMBEDDING_CONFIG, EmbeddingConfig
from noteloom.plans.catalog import discover_jobs
from noteloom.schemas import DIMENSION, NOTES, SEARCH_REQUESTS, SECTIONS
from noteloom.session import build_session
from noteloom.sources.workspace import Workspace, read_table, read_tables


def ask(
    spark: SparkSession,
    data_dir: str,
    question: str,
    *,
    folder: str | None = None,
    min_results: int = MIN_RESULTS,
    max_results: int = MAX_RESULTS,
    ladder: ThresholdSchedule = DEFAULT_THRESHOLD_SCHEDULE,
    embedder: Embedder = DEFAULT_EMBEDDING_CONFIG.embedder,
) -> DataFrame:
    """Search the stored sections for one question, with the model that embedded them."""
    if not question.strip():
        raise ValueError("the question is empty")
    request = {
        "query_id": 0,
        "query_text": question,
        "folder_path": folder,
        "min_results": min_results,
        "max_results": max_results,
    }
    requests_df = embed_questions(
        spark.createDataFrame([request], SEARCH_REQUESTS.ddl), embedder
    )
    corpus = Corpus(*read_tables(spark, data_dir, SECTIONS, NOTES), embedder.dimension)
    hits_df = adaptive.format_hits(adaptive.search(corpus, requests_df, ladder))
    return hits_df.drop("query_id").orderBy("rank")


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run Spark SQL over notes, relationships, note_embeddings and the function match_notes."""
    Workspace(spark, data_dir).register_views()
    register_match_function(spark)
    return spark.sql(statement)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="noteloom", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; by default, spark-submit decides"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="SETTING=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {"ask": ask, "sql": sql, **discover_jobs()}.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type is datetime:
        parser.add_argument(
            flag, type=_parse_timestamp, default=datetime.now(UTC), help="default: now"
        )
    elif param_type is ThresholdSchedule:
        parser.add_argument(
            flag, type=float, nargs=3, metavar=("INITIAL", "MINIMUM", "STEP")
        )
    elif param_type in (EmbeddingConfig, Embedder):
        parser.add_argument(
            "--model-dir", help="embed with the model that vault_embedder stored"
        )
        if param_type is EmbeddingConfig:
            parser.add_argument(
                "--vocabulary", help="cut by these subword tokens, not by words"
            )
            parser.add_argument("--split-pattern", default=DEFAULT_SPLIT_PATTERN)
            parser.add_argument("--chunk-tokens", type=int, default=CHUNK_TOKENS)
    else:
        help_text = None if default is None else f"default: {default}"
        parser.add_argument(flag, type=param_type, default=default, help=help_text)


def _embedder(spark: SparkSession, options: argparse.Namespace) -> Embedder | None:
    if options.model_dir:
        model_df = read_table(spark, options.model_dir, TOPIC_MODEL)
        return TopicEmbedder.from_frame(model_df, DIMENSION)
    return HostedEmbedder.from_settings(spark)


def _resolve_argument(
    spark: SparkSession, options: argparse.Namespace, parameter: inspect.Parameter
):
    if parameter.name == "embedder":
        return _embedder(spark, options) or parameter.default
    if parameter.name == "recipe":
        tokenizer = WordTokenizer()
        if options.vocabulary:
            tokenizer = BytePairTokenizer(
                spark, options.vocabulary, options.split_pattern
            )
        embedder = _embedder(spark, options) or HashingEmbedder()
        return EmbeddingConfig(tokenizer, options.chunk_tokens, embedder)
    if parameter.name == "ladder":
        return ThresholdSchedule(*options.ladder or ())
    return getattr(options, parameter.name)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    spark = build_session(
        options.master, dict(pair.partition("=")[::2] for pair in options.conf)
    )
    try:
        job_kwargs = {
            p.name: _resolve_argument(spark, options, p)
            for p in _get_job_parameters(options.job)
        }
        result_df = options.job(spark, **job_kwargs)
    except (OSError, ValueError) as error:
        parser.exit(1, f"noteloom: {error}\n")
    if options.output:
        result_df.write.parquet(options.output)
        result_df = spark.read.parquet(options.output)
    for row in result_df.limit(options.show).toArrow().to_pylist():
        print(json.dumps(row, ensure_ascii=False, default=str))
