"""Predict film genres from plots, keywords and casts."""

from __future__ import annotations

import inspect
import logging
from argparse import SUPPRESS, ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reeltag.catalogue import Catalogue
from reeltag.config import (
    HASH_ALGORITHMS,
    LISTS,
    PLOT,
    VOTING_RULES,
    Hashing,
    ReportStyle,
    RunOptions,
)
from reeltag.plans import analyses, classify, experiments, models, prepare, selection
from reeltag.queries.registry import discover_queries
from reeltag.runtime import build_session, build_local_config
from reeltag.sources.model_store import ModelStore
from reeltag.sources.storage import write_table
from reeltag.sources.tables import read_catalogue
from reeltag.sources.textfiles import read_list_files, scan_dump, scan_run_folders
from reeltag.streaming import models as model_streams
from reeltag.streaming import tables as table_streams
from reeltag.streaming.feed import open_feed

Command = Callable[[SparkSession, Namespace], object]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, validating its options before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.options = _settings_from_args(
            RunOptions, args, hashing=_settings_from_args(Hashing, args)
        )
    except ValueError as error:
        parser.error(str(error))
    args.style = _settings_from_args(ReportStyle, args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reeltag").setLevel(logging.INFO)
    args.run(_create_session(args), args)


def _create_session(args: Namespace) -> SparkSession:
    name = f"reeltag {args.command}"
    return (
        build_session(name, build_local_config(args.local))
        if args.local
        else build_session(name)
    )


def _settings_from_args(settings_cls: type, args: Namespace, **kwargs: Any) -> Any:
    field_names = {field.name for field in fields(settings_cls)}
    cli_values = {
        name: value for name, value in vars(args).items() if name in field_names
    }
    return settings_cls(**cli_values, **kwargs)


def _get_input_paths(args: Namespace, names: Iterable[str] = LISTS) -> dict[str, str]:
    return {name: path for name in names if (path := getattr(args, f"{name}_path"))}


def _scan_dumps(
    spark: SparkSession, args: Namespace, names: Iterable[str] = LISTS
) -> dict:
    charsets = dict(args.charset)
    paths = _get_input_paths(args, names).items()
    return {
        name: scan_dump(spark, name, path, charsets.get(name)) for name, path in paths
    }


def _load_catalogue(
    spark: SparkSession, args: Namespace, names: Sequence[str] = ()
) -> Catalogue:
    names = names or args.options.needed_lists
    if args.tables:
        return read_catalogue(spark, args.tables, names)
    if args.stored:
        return prepare.load_stored_catalogue(spark, args.stored, names)
    lines = read_list_files(spark, _get_input_paths(args, names), dict(args.charset))
    return Catalogue.from_rows(
        prepare.load_list_lines(lines, args.output, args.strict), names
    )


def _load_model_catalogue(spark: SparkSession, args: Namespace) -> Catalogue:
    return _load_catalogue(
        spark, args, ModelStore(spark, args.model).options.needed_lists
    )


def _open_feed_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_feed(spark, args.feed, args.files_per_batch)


def _classify(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate on a train/test split of the labelled titles and report the errors."""
    classify.classify(
        _load_catalogue(spark, args), args.options, args.style, args.output
    )


def _classify_dumps(spark: SparkSession, args: Namespace) -> None:
    """Build the error report from raw dumps, reusing lists whose dumps have not changed."""
    dumps = _scan_dumps(spark, args, args.options.needed_lists)
    classify.classify_dumps(spark, dumps, args.output, args.options, args.style)


def _sweep(spark: SparkSession, args: Namespace) -> None:
    """Write a report for each iteration count, skipping completed runs."""
    catalogue = _load_catalogue(spark, args)
    experiments.sweep_iterations(
        catalogue, args.options, args.output, args.counts, args.style
    )


def _ablate(spark: SparkSession, args: Namespace) -> None:
    """Write a report for each combination of views and voting rule."""
    experiments.ablate_views(
        _load_catalogue(spark, args), args.options, args.output, args.style
    )


def _bundle(spark: SparkSession, args: Namespace) -> None:
    """Concatenate each run's files into one text file next to the run's folder."""
    experiments.bundle_runs(scan_run_folders(spark, args.sweeps), args.sweeps)


def _collate(spark: SparkSession, args: Namespace) -> None:
    """Combine sweep reports into matrices for a spreadsheet."""
    run_files = scan_run_folders(spark, args.sweeps)
    experiments.collate_sweeps(run_files, args.options.genres, args.output, args.counts)


def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Parse sweep reports into typed tables, audits and curves."""
    run_files = scan_run_folders(spark, args.sweeps)
    analyses.analyse_sweeps(run_files, args.options.genres, args.output, args.only)


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Profile the catalogue's genres, coverage and terms."""
    analyses.profile_catalogue(
        _load_catalogue(spark, args), args.options, args.output, args.only
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train models and save them to the output folder, resuming from any checkpoint there."""
    catalogue = _load_catalogue(spark, args)
    if args.converge:
        models.converge_and_store(catalogue, args.options, args.output)
    else:
        models.train_and_store(catalogue, args.options, args.output, args.save_every)


def _cross_validate(spark: SparkSession, args: Namespace) -> None:
    """Select each model's iteration count by cross-validation and save the models."""
    catalogue = _load_catalogue(spark, args)
    best_iterations_df = selection.cross_validate(
        catalogue, args.options, args.output, args.counts
    )
    write_table(best_iterations_df, f"{args.output}/choices")


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Merge new dumps, retrain and compare the errors with those of saved models."""
    catalogue = read_catalogue(spark, args.tables)
    selection.retrain(catalogue, _scan_dumps(spark, args), args.model, args.output)


def _assess(spark: SparkSession, args: Namespace) -> None:
    """Evaluate saved models on the held-out titles and explain what they have learnt."""
    analyses.assess_models(
        _load_model_catalogue(spark, args), args.model, args.output, args.only
    )


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Predict genres for unlabelled titles."""
    models.label_new_titles(_load_model_catalogue(spark, args), args.model, args.output)


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Parse a raw dump into a list with one record per line."""
    lines = scan_dump(spark, args.list, args.dump, args.charset)
    prepare.prepare_list(spark, args.list, lines, args.output, args.keep_unclosed)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new dumps into the catalogue stored in the output folder."""
    base_catalogue = read_catalogue(spark, args.tables) if args.tables else None
    prepare.merge_delivery(spark, _scan_dumps(spark, args), args.output, base_catalogue)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the catalogue as four list files."""
    prepare.export_lists(_load_catalogue(spark, args), args.output)


def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Append each feed line to its list's table exactly once."""
    table_streams.ingest_lists(
        _open_feed_from_args(spark, args), args.output, args.interval
    )


def _stream_plots(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each title's latest plot."""
    table_streams.latest_plots(
        _open_feed_from_args(spark, args), args.output, args.interval
    )


def _stream_genre_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily counts of genre assignments."""
    feed = _open_feed_from_args(spark, args)
    table_streams.daily_genre_counts(
        feed, args.options.genres, args.output, args.interval
    )


def _stream_complete(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the titles that have records in all four lists."""
    feed = _open_feed_from_args(spark, args)
    table_streams.complete_titles(feed, args.options.genres, args.output, args.interval)


def _stream_idf(spark: SparkSession, args: Namespace) -> None:
    """Update the catalogue's IDF as plots arrive."""
    feed = _open_feed_from_args(spark, args)
    catalogue = _load_catalogue(spark, args, [PLOT])
    model_streams.maintain_idf(
        feed, catalogue, args.output, args.options.hashing, args.interval
    )


def _stream_score(spark: SparkSession, args: Namespace) -> None:
    """Predict genres for each plot as it arrives."""
    feed = _open_feed_from_args(spark, args)
    model_streams.suggest_genres(feed, args.model, args.output, args.interval)


def _stream_train(spark: SparkSession, args: Namespace) -> None:
    """Incrementally train saved models on titles as they become eligible examples."""
    feed = _open_feed_from_args(spark, args)
    catalogue = _load_model_catalogue(spark, args)
    model_streams.update_models(
        feed, catalogue, args.model, args.output, interval=args.interval
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of Parquet tables and write the result."""
    writes_files = "output" in inspect.signature(args.query).parameters
    result_df = args.query(
        spark, args.tables, **({"output": args.output} if writes_files else {})
    )
    write_table(result_df, f"{args.output}/result")


def _parse_str_list(text: str) -> list[str]:
    return text.split(",")


def _parse_int_list(text: str) -> list[int]:
    return [int(value) for value in text.split(",")]


def _parse_list_charset(text: str) -> tuple[str, str]:
    name, charset = text.split("=")
    if name not in LISTS:
        raise ValueError(name)
    return name, charset


def _add_charset_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--charset",
        type=_parse_list_charset,
        action="append",
        default=[],
        metavar="LIST=CHARSET",
        help="default: UTF-8, but ISO-8859-1 for the actor dump",
    )


def _add_catalogue_args(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "catalogue", "Read from list files unless a folder is given."
    )
    for name in LISTS:
        group.add_argument(
            f"--{name}-file",
            dest=f"{name}_path",
            default=f"{name}.list",
            metavar="PATH",
            help="default: %(default)s",
        )
    group.add_argument("--strict", action="store_true", help="fail on malformed lines")
    sources = group.add_mutually_exclusive_group()
    sources.add_argument(
        "--tables", metavar="FOLDER", help="a folder of Parquet tables"
    )
    sources.add_argument(
        "--stored", metavar="FOLDER", help="the output of merge or classify-dumps"
    )
    _add_charset_args(parser)


def _add_dump_args(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "raw dumps", "Files, folders or globs, plain or gzip."
    )
    for name in LISTS:
        group.add_argument(f"--{name}-dump", dest=f"{name}_path", metavar="PATH")
    _add_charset_args(parser)


def _add_genre_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--genres", type=_parse_str_list, default=SUPPRESS, help="default: the usual 24"
    )


def _add_hashing_args(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("hashing", argument_default=SUPPRESS).add_argument
    add("--hash", dest="algorithm", choices=HASH_ALGORITHMS, help="default: md5")
    add(
        "--hash-bits",
        dest="bits",
        type=int,
        help="vectors have 2^BITS buckets; default: 20",
    )


def _add_training_args(parser: ArgumentParser) -> None:
    _add_genre_args(parser)
    _add_hashing_args(parser)
    add = parser.add_argument_group("training", argument_default=SUPPRESS).add_argument
    add(
        "--views",
        "--features",
        type=_parse_str_list,
        help="default: plot,keywords,actors",
    )
    add("-i", "--iterations", type=int, help="default: 100")
    add(
        "-s",
        "--sampling",
        type=float,
        help="share of each view's rows to keep; default: 1",
    )
    add(
        "-t",
        "--train-share",
        type=float,
        help="share of the examples to train on; default: 0.7",
    )
    add("--voting-rule", choices=VOTING_RULES, help="default: unanimous")
    add(
        "--required-views",
        type=_parse_str_list,
        help="views that examples need although not trained on",
    )
    add(
        "--keep-other-genres",
        action="store_true",
        help="use titles of other genres as negatives",
    )
    add("--min-doc-freq", type=int, help="mute plot words found in fewer titles")
    add(
        "--binary-bags",
        action="store_true",
        help="ignore repeats of keywords and actors",
    )
    add("--sample-seed", type=int, help="default: 5")
    add("--split-seed", type=int, help="default: 11")


def _add_report_args(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("report").add_argument
    add(
        "--csv",
        action=BooleanOptionalAction,
        default=False,
        help="values instead of prose",
    )
    add("-d", "--details", action="store_true", help="add a line for every test title")
    add(
        "--legacy-right",
        action="store_true",
        help="miscount right decisions as older reports do",
    )


def _add_iteration_count_args(parser: ArgumentParser) -> None:
    defaults = experiments.SWEEP_ITERATIONS
    parser.add_argument(
        "--counts", type=_parse_int_list, default=defaults, help="default: 0,5,...,100"
    )


def _add_model_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model", required=True, metavar="FOLDER", help="the output of train"
    )


def _add_feed_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "feed", help="the folder in which the feed's Parquet files arrive"
    )
    parser.add_argument(
        "--interval", help='such as "1 minute"; by default, stop when caught up'
    )
    parser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="default: all new files"
    )


def _add_sweep_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "sweeps", help="the folder of a sweep's runs, or a folder of such folders"
    )


def _add_table_filter_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--only",
        type=_parse_str_list,
        default=(),
        metavar="TABLES",
        help="default: all",
    )


def _add_common_args(parser: ArgumentParser, needs_output: bool = True) -> None:
    parser.add_argument("-o", "--output", required=needs_output, metavar="FOLDER")
    parser.add_argument(
        "--local", metavar="MEMORY", help="size Spark for this machine, such as 8g"
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reeltag", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *arg_groups: Callable
    ) -> ArgumentParser:
        sub = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        _add_common_args(sub, needs_output=handler not in (_classify, _bundle))
        sub.set_defaults(run=handler)
        for add_group in arg_groups:
            add_group(sub)
        return sub

    add_command(
        "classify", _classify, _add_catalogue_args, _add_training_args, _add_report_args
    )
    add_command(
        "classify-dumps",
        _classify_dumps,
        _add_dump_args,
        _add_training_args,
        _add_report_args,
    )
    experiment_args = (_add_catalogue_args, _add_training_args, _add_report_args)
    add_command(
        "sweep", _sweep, *experiment_args, _add_iteration_count_args
    ).set_defaults(csv=True)
    add_command("ablate", _ablate, *experiment_args).set_defaults(csv=True)
    add_command("bundle", _bundle, _add_sweep_args)
    add_command(
        "collate", _collate, _add_sweep_args, _add_genre_args, _add_iteration_count_args
    )
    add_command(
        "analyse", _analyse, _add_sweep_args, _add_genre_args, _add_table_filter_args
    )
    add_command(
        "profile",
        _profile,
        _add_catalogue_args,
        _add_training_args,
        _add_table_filter_args,
    )

    sub = add_command("train", _train, _add_catalogue_args, _add_training_args)
    sub.add_argument(
        "--save-every", type=int, metavar="ITERATIONS", help="default: by the clock"
    )
    sub.add_argument(
        "--converge", action="store_true", help="go on until nearly optimal"
    )
    sub = add_command(
        "cross-validate", _cross_validate, _add_catalogue_args, _add_training_args
    )
    defaults = selection.CANDIDATE_ITERATIONS
    sub.add_argument(
        "--counts", type=_parse_int_list, default=defaults, help="default: 5,10,...,100"
    )
    sub = add_command("retrain", _retrain, _add_dump_args, _add_model_args)
    sub.add_argument(
        "--tables", required=True, metavar="FOLDER", help="the catalogue so far"
    )
    add_command(
        "assess", _assess, _add_catalogue_args, _add_model_args, _add_table_filter_args
    )
    add_command("predict", _predict, _add_catalogue_args, _add_model_args)

    sub = add_command("prepare", _prepare)
    sub.add_argument("list", choices=LISTS)
    sub.add_argument("dump", help="a file, folder or glob, plain or gzip")
    sub.add_argument("--charset", help="default: UTF-8, but ISO-8859-1 for actors")
    sub.add_argument(
        "--keep-unclosed", action="store_true", help="keep a plot that ends its file"
    )

    sub = add_command("merge", _merge, _add_dump_args)
    sub.add_argument(
        "--tables", metavar="FOLDER", help="Parquet tables to start a new store from"
    )
    add_command("export", _export, _add_catalogue_args)

    add_command("stream-ingest", _stream_ingest, _add_feed_args)
    add_command("stream-plots", _stream_plots, _add_feed_args)
    add_command(
        "stream-genre-counts", _stream_genre_counts, _add_feed_args, _add_genre_args
    )
    add_command("stream-complete", _stream_complete, _add_feed_args, _add_genre_args)
    add_command(
        "stream-idf",
        _stream_idf,
        _add_feed_args,
        _add_catalogue_args,
        _add_hashing_args,
    )
    add_command("stream-score", _stream_score, _add_feed_args, _add_model_args)
    add_command(
        "stream-train",
        _stream_train,
        _add_feed_args,
        _add_catalogue_args,
        _add_model_args,
    )

    sub = commands.add_parser("query", help=_query.__doc__, description=_query.__doc__)
    queries = sub.add_subparsers(required=True, metavar="NAME")
    for name, query in discover_queries().items():
        sub = queries.add_parser(name, help=query.__doc__.replace("%", "%%"))
        sub.add_argument("tables", help="a folder of Parquet tables")
        _add_common_args(sub)
        sub.set_defaults(run=_query, query=query)
    return parser
