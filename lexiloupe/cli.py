"""The command line: `python -m lexiloupe <job> ...`, one subcommand for each job."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from lexiloupe.columns import BODY, ID, LABEL, TEXT, TITLE, ColumnNames
from lexiloupe.errors import InvalidSettings, LexiloupeError
from lexiloupe.functions.factor_kernels import LOSSES
from lexiloupe.operators.classifiers import DEFAULT_CANDIDATES, KINDS, Candidate
from lexiloupe.operators.entities import find_entities
from lexiloupe.operators.label_audit import SUSPECT_BELOW
from lexiloupe.operators.sentiment import CANDIDATES, SentimentModel
from lexiloupe.operators.similarity import Search
from lexiloupe.operators.themes import THEME_MODEL
from lexiloupe.plans import (
    analysis,
    labelling,
    loading,
    promotion,
    sentiment,
    sweep,
    themes,
)
from lexiloupe.plans.feature_sets import FeatureSet
from lexiloupe.plans.similarity import find_similar_reviews
from lexiloupe.plans.stages import stored_stages
from lexiloupe.plans.study import PHASES, Study
from lexiloupe.plans.upserts import CountedCorpus, StoredCorpus
from lexiloupe.queries.catalog import all_queries
from lexiloupe.session import build_session, create_small_df
from lexiloupe.settings import (
    LEMMA_KINDS,
    NGRAM_LIMITS,
    RECOMMENDED,
    STANDARD_GRID,
    Settings,
)
from lexiloupe.sources.inputs import TableSource, read_documents, read_table
from lexiloupe.sources.store import Record, Store
from lexiloupe.sources.word_lists import WordLists
from lexiloupe.streaming import current, daily
from lexiloupe.streaming.feed import read_feed
from lexiloupe.streaming.ingest import CsvInbox

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace


def _count_or_share(text: str) -> int | float:
    return int(text) if text.isdigit() else float(text)


def _load_word_lists(spark: SparkSession, args: Arguments) -> WordLists:
    return WordLists(
        spark, args.stop_words, args.lexicon, args.readings, args.pos_pairs
    )


def _names(args: Arguments) -> ColumnNames:
    label = None if args.unlabelled else args.label_column
    return ColumnNames(args.id_column, tuple(args.text_columns), label)


def _resolve_reviews_input(spark: SparkSession, args: Arguments) -> TableSource:
    names = _names(args)
    is_standard = names in (ColumnNames(), ColumnNames(label=None))
    return (
        args.reviews
        if is_standard
        else names.standardize(read_table(spark, args.reviews))
    )


def _settings(args: Arguments, base: Settings | None = None) -> Settings:
    options = {
        name: getattr(args, name)
        for name in ("min_df", "max_df", "lang", "norm", "lemmas")
    }
    return replace(base or Settings.named(args.config), **options)


def _candidates(args: Arguments) -> Sequence[Candidate]:
    return (
        [DEFAULT_CANDIDATES.get(args.kind, Candidate())]
        if args.no_tuning
        else CANDIDATES
    )


def _print_locations(record: Record) -> None:
    print(
        json.dumps(
            {table: record.locations(table) for table in record.tables}, indent=1
        )
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of review CSV files as a corpus."""
    _print_locations(
        loading.load_csv_folder(spark, args.csv_folder, args.output, _names(args))
    )


def _learn_lemmas(spark: SparkSession, args: Arguments) -> None:
    """Learn a French lexicon from reviews, to inspect or to pass as --lexicon."""
    _print_locations(
        loading.export_lexicon(spark, _resolve_reviews_input(spark, args), args.output)
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export every cleaning stage's text as CSV."""
    job = (
        spark,
        _resolve_reviews_input(spark, args),
        args.output,
        _load_word_lists(spark, args),
        _settings(args),
    )
    _print_locations(loading.export_corpus(*job))


def _vectorize(spark: SparkSession, args: Arguments) -> None:
    """Publish one feature set, unless it is up to date."""
    reviews = args.reviews if args.from_csv else _resolve_reviews_input(spark, args)
    job = spark, reviews, args.output, _load_word_lists(spark, args), _settings(args)
    if args.from_csv:
        published = loading.vectorize_csv_folder(*job, _names(args))
    elif args.keep_stages:
        published = sweep.publish_in_stages(*job)
    else:
        published = sweep.refresh_feature_set(
            *job, labelled=not args.unlabelled
        ).feature_set
    _print_locations(published.record)


def _weigh_csv(spark: SparkSession, args: Arguments) -> None:
    """Vectorise new CSV files with a feature set's model and column names."""
    features = FeatureSet.load(spark, args.features, args.config)
    _print_locations(
        loading.weigh_csv_folder(spark, features, args.csv_folder, args.output)
    )


def _similar(spark: SparkSession, args: Arguments) -> None:
    """Find the documents of a feature set that are most similar to each review."""
    job = (
        spark,
        args.features,
        args.config,
        _resolve_reviews_input(spark, args),
        args.output,
    )
    _print_locations(find_similar_reviews(*job, Search(args.count, args.recall)))


def _sweep(spark: SparkSession, args: Arguments) -> None:
    """Publish the 24 standard feature sets, or those of a settings table; resumes if run again."""
    if args.settings_table:
        requests = sweep.read_requests(spark, args.settings_table)
    else:
        requests = {each.name: _settings(args, each) for each in STANDARD_GRID}
    job = (
        spark,
        _resolve_reviews_input(spark, args),
        args.output,
        _load_word_lists(spark, args),
    )
    report = sweep.run_sweep(*job, requests, args.keep_stages, args.max_ngram)
    statuses = {name: outcome.status for name, outcome in report.outcomes.items()}
    print(json.dumps({**report.progress(), "feature_sets": statuses}, indent=1))
    report.raise_for_failures()


def _status(spark: SparkSession, args: Arguments) -> None:
    """Show which of the 24 standard feature sets, and which of their stages, a location holds."""
    store = Store(spark, args.location)
    for name in (settings.name for settings in STANDARD_GRID):
        record = store.find(name)
        shape = record and "{n_docs} documents by {n_features} terms".format(
            **record.facts
        )
        print(name, shape or "pending", *stored_stages(store, name))


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge new, edited and wiped reviews into a stored corpus."""
    corpus = StoredCorpus(spark, args.corpus)
    if args.start_from:
        corpus.create(args.start_from)
    print(json.dumps({"changed": corpus.merge(args.feed)}))


def _train(spark: SparkSession, args: Arguments) -> None:
    """Tune, test and save the sentiment model."""
    job = (
        spark,
        _resolve_reviews_input(spark, args),
        args.model,
        _load_word_lists(spark, args),
        _settings(args),
    )
    _print_locations(sentiment.train_model(*job, _candidates(args), args.kind))


def _train_features(spark: SparkSession, args: Arguments) -> None:
    """Fit, test and save a sentiment model on the stored weights of a feature set."""
    job = spark, args.features, args.config, args.kind, args.model
    _print_locations(sentiment.train_on_feature_set(*job))


def _retrain(spark: SparkSession, args: Arguments) -> None:
    """Retrain with newly delivered CSV files, and serve the new version if it tests better."""
    job = (
        spark,
        args.model,
        _resolve_reviews_input(spark, args),
        args.csv_folder,
        _load_word_lists(spark, args),
    )
    promotion.retrain_model(*job, _settings(args), _names(args)).read("versions").show()


def _train_labels(spark: SparkSession, args: Arguments) -> None:
    """Learn a label column with any classes, and fill it in where it is missing."""
    job = (
        spark,
        args.reviews,
        args.model,
        _load_word_lists(spark, args),
        _names(args),
        _settings(args),
    )
    _print_locations(labelling.train_label_model(*job))


def _predict_labels(spark: SparkSession, args: Arguments) -> None:
    """Label reviews with a model that train-labels saved."""
    _print_locations(
        labelling.predict_labels(spark, args.model, args.reviews, args.output)
    )


def _audit_labels(spark: SparkSession, args: Arguments) -> None:
    """List the sentiment labels that are misspelt, contradicted by a copy, or improbable."""
    job = (
        spark,
        _resolve_reviews_input(spark, args),
        args.output,
        _load_word_lists(spark, args),
    )
    _print_locations(labelling.audit_labels(*job, args.threshold, _settings(args)))


def _evaluate(spark: SparkSession, args: Arguments) -> None:
    """Test a saved sentiment model on a folder of labelled CSV files."""
    job = spark, args.model, args.csv_folder, args.output, _names(args)
    _print_locations(sentiment.evaluate_model(*job))


def _predict(spark: SparkSession, args: Arguments) -> None:
    """Predict the sentiment of reviews with a saved model."""
    _print_locations(
        sentiment.predict_reviews(spark, args.model, args.reviews, args.output)
    )


def _themes(spark: SparkSession, args: Arguments) -> None:
    """Find, save and report themes. Of several counts or losses, the most coherent wins."""
    reviews = _resolve_reviews_input(spark, args)
    job = spark, reviews, args.model, _load_word_lists(spark, args)
    found = themes.select_themes(*job, args.counts, args.losses, _settings(args))
    found.write_report(reviews)
    _print_locations(found.record)


def _new_themes(spark: SparkSession, args: Arguments) -> None:
    """Find the themes of new reviews, keep the numbers of the saved ones and show what is new."""
    job = (
        spark,
        args.model,
        _resolve_reviews_input(spark, args),
        args.output,
        args.count,
    )
    _print_locations(themes.find_emerging_themes(*job).record)


def _cluster(spark: SparkSession, args: Arguments) -> None:
    """Group reviews by content."""
    job = (
        spark,
        _resolve_reviews_input(spark, args),
        args.output,
        _load_word_lists(spark, args),
    )
    _print_locations(themes.find_clusters(*job, args.count, _settings(args)))


def _annotate_features(spark: SparkSession, args: Arguments) -> None:
    """Find themes and clusters in the stored weights of a feature set."""
    job = (
        spark,
        args.features,
        args.config,
        args.output,
        args.count,
        args.loss,
        args.clusters,
    )
    _print_locations(themes.annotate_feature_set(*job))


def _entities(spark: SparkSession, args: Arguments) -> None:
    """List the models, carriers, places, order numbers and amounts that reviews name."""
    names = read_table(spark, args.names) if args.names else None
    found = find_entities(read_documents(spark, args.reviews), names)
    _print_locations(Store(spark, args.output).export("entities", "mentions", found))


def _analyze(spark: SparkSession, args: Arguments) -> None:
    """Give reviews their sentiment and themes from the two models saved at one location."""
    job = spark, args.model, args.model, args.reviews, args.output
    _print_locations(analysis.analyze_new_reviews(*job))


def _ask(spark: SparkSession, args: Arguments) -> None:
    """Print the sentiment of one sentence, and its themes if the location has a theme model."""
    if Store(spark, args.model).latest(THEME_MODEL):
        docs = create_small_df(
            spark, [(0, args.sentence)], f"{ID} bigint, {TEXT} string"
        )
        analysed = analysis.Analyzer.load(spark, args.model, args.model).analyze(docs)
        answer = analysed.drop(ID).first().asDict()
    else:
        answer = SentimentModel.load(spark, args.model).predict_sentence(args.sentence)
    print(json.dumps(answer, ensure_ascii=False))


def _study(spark: SparkSession, args: Arguments) -> None:
    """Go from CSV files to features, both models and annotated reviews; resumes if run again."""
    inputs = spark, args.csv_folder, args.output, _load_word_lists(spark, args)
    options = _settings(args), _candidates(args), args.count, args.loss, _names(args)
    Study(*inputs, *options).run(args.last_phase)


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Append the CSV files that arrive in a folder to a corpus."""
    inbox = CsvInbox(spark, args.csv_folder, args.output, _names(args))
    inbox.follow(args.every).awaitTermination()


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from the Parquet files of reviews that arrive in a folder."""
    feed = read_feed(spark, args.feed)
    lists = _load_word_lists(spark, args)
    settings = _settings(args)
    if args.table == "frequencies":
        corpus = CountedCorpus(spark, args.output, lists, settings)
        query = current.follow_corpus(corpus, feed, args.every)
    elif args.table == "cleaned":
        table = current.cleaned_reviews(spark, args.output, lists.cleaner(settings))
        query = table.follow(feed, args.every)
    else:
        query = _build_incremental_table(spark, args).follow(feed, args.every)
    query.awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Answer a ready-made question about a folder of standard tables."""
    answer = all_queries()[args.name](spark, args.folder)
    if args.output:
        _print_locations(
            Store(spark, args.output).export(args.name, "rows", answer, args.format)
        )
    else:
        answer.show(30, truncate=80)


def _unused(spark: SparkSession, args: Arguments) -> None:
    """List the replaced and half-written folders of a location, which may be deleted."""
    for folder in Store(spark, args.location).unused_folders():
        print(folder)


def _build_incremental_table(
    spark: SparkSession, args: Arguments
) -> current.CurrentResults | daily.DailyCounts:
    if args.using is None:
        raise InvalidSettings(f"the {args.table} table needs --using")
    match args.table:
        case "vectors":
            vectorizer = FeatureSet.load(spark, args.using, args.config).vectorizer()
            return current.review_vectors(spark, args.output, vectorizer)
        case "analysis":
            analyzer = analysis.Analyzer.load(spark, args.using, args.using)
            return current.analysed_reviews(spark, args.output, analyzer)
        case "sentiment":
            return daily.daily_sentiment(
                spark, args.output, SentimentModel.load(spark, args.using)
            )
        case _:
            return daily.vocabulary_drift(
                spark, args.output, read_documents(spark, args.using)
            )


def _build_column_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument("--id-column", default=ID)
    options.add_argument("--text-columns", nargs="+", default=[TITLE, BODY])
    options.add_argument("--label-column", default=LABEL)
    options.add_argument(
        "--unlabelled", action="store_true", help="there is no label column"
    )
    return options


def _build_feature_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False, parents=[_build_column_parser()])
    about_config = "default: %(default)s; NG3-6 asks for terms of 3 to 6 words"
    options.add_argument("--config", default=RECOMMENDED.name, help=about_config)
    options.add_argument("--stop-words", help="Parquet table of word and lang")
    options.add_argument("--lexicon", help="Parquet table of form and lemma")
    options.add_argument("--lemmas", choices=LEMMA_KINDS, default=RECOMMENDED.lemmas)
    options.add_argument(
        "--readings", help="Parquet table of word readings, for lemmas by context"
    )
    options.add_argument(
        "--pos-pairs", help="Parquet table of part-of-speech pairs, likewise"
    )
    options.add_argument("--lang", default=RECOMMENDED.lang, help="which stop list")
    options.add_argument("--min-df", type=_count_or_share, default=RECOMMENDED.min_df)
    options.add_argument("--max-df", type=_count_or_share, default=RECOMMENDED.max_df)
    options.add_argument("--norm", choices=["l2", "l1"], default=RECOMMENDED.norm)
    return options


def build_parser() -> argparse.ArgumentParser:
    """The parser for all jobs."""
    parser = argparse.ArgumentParser(prog="lexiloupe")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        run: Callable,
        *positionals: str,
        cleans: bool = False,
        names_columns: bool = False,
    ) -> argparse.ArgumentParser:
        parents = (
            [_build_feature_parser()]
            if cleans
            else [_build_column_parser()] if names_columns else []
        )
        name = run.__name__.lstrip("_").replace("_", "-")
        about = run.__doc__
        job = jobs.add_parser(name, parents=parents, help=about, description=about)
        for positional in positionals:
            job.add_argument(positional)
        job.set_defaults(run=run)
        return job

    add(_load, "csv_folder", "output", names_columns=True)
    add(_learn_lemmas, "reviews", "output", names_columns=True)
    add(_export, "reviews", "output", cleans=True)
    vectorize = add(
        _vectorize, "reviews", "output", cleans=True
    ).add_mutually_exclusive_group()
    add(_weigh_csv, "features", "config", "csv_folder", "output")
    similar = add(
        _similar, "features", "config", "reviews", "output", names_columns=True
    )
    sweeping = add(_sweep, "reviews", "output", cleans=True)
    add(_status, "location")
    merge = add(_merge, "feed", "corpus")
    train = add(_train, "reviews", "model", cleans=True)
    on_features = add(_train_features, "features", "config", "model")
    add(_retrain, "model", "reviews", "csv_folder", cleans=True)
    add(_train_labels, "reviews", "model", cleans=True)
    add(_predict_labels, "model", "reviews", "output")
    audit = add(_audit_labels, "reviews", "output", cleans=True)
    add(_evaluate, "model", "csv_folder", "output", names_columns=True)
    add(_predict, "model", "reviews", "output")
    theming = add(_themes, "reviews", "model", cleans=True)
    renewing = add(_new_themes, "model", "reviews", "output", names_columns=True)
    cluster = add(_cluster, "reviews", "output", cleans=True)
    annotate = add(_annotate_features, "features", "config", "output")
    entities = add(_entities, "reviews", "output")
    add(_analyze, "model", "reviews", "output")
    add(_ask, "model", "sentence")
    study = add(_study, "csv_folder", "output", cleans=True)
    watch = add(_watch, "csv_folder", "output", names_columns=True)
    follow = add(_follow, "feed", "output", cleans=True)
    query = add(_query, "folder")
    add(_unused, "location")

    vectorize.add_argument(
        "--from-csv", action="store_true", help="reviews is a CSV folder"
    )
    similar.add_argument(
        "--count", type=int, default=Search.k, help="matches for each review"
    )
    similar.add_argument(
        "--recall", type=float, default=Search.recall, help="1 is exact"
    )
    audit.add_argument("--threshold", type=float, default=SUSPECT_BELOW)
    renewing.add_argument(
        "--count", type=int, default=7, help="at least as many as were saved"
    )
    sweeping.add_argument("--max-ngram", type=int, default=max(NGRAM_LIMITS))
    sweeping.add_argument(
        "--settings-table", help="Parquet table of settings to build instead"
    )
    merge.add_argument("--start-from", help="first replace the corpus by these reviews")
    theming.add_argument("--counts", type=int, nargs="+", default=[6])
    theming.add_argument("--losses", choices=LOSSES, nargs="+", default=["frobenius"])
    annotate.add_argument("--clusters", type=int, default=6)
    entities.add_argument(
        "--names", help="Parquet table of name, kind, entity and ambiguous"
    )
    study.set_defaults(kind="logistic")
    study.add_argument("--last-phase", choices=PHASES, default=PHASES[-1])
    follow.add_argument(
        "table",
        choices=["cleaned", "frequencies", "vectors", "analysis", "sentiment", "drift"],
    )
    follow.add_argument(
        "--using", help="the feature sets, models or, for drift, known reviews"
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those below"
    )
    query.add_argument(
        "--output", help="store all rows here instead of showing the first"
    )
    query.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {each.__doc__}" for name, each in all_queries().items()
    )
    for job in (vectorize, sweeping):
        job.add_argument("--keep-stages", action="store_true", help="store every stage")
    for job in (train, study):
        job.add_argument(
            "--no-tuning", action="store_true", help="fit the default penalty only"
        )
    for job in (train, on_features):
        job.add_argument("--kind", choices=KINDS, default="logistic")
    for job in (annotate, study):
        job.add_argument("--loss", choices=LOSSES, default="frobenius")
    for job in (cluster, annotate, study):
        job.add_argument(
            "--count", type=int, default=6, help="how many clusters or themes"
        )
    for job in (watch, follow):
        job.add_argument(
            "--every", help='keep running at an interval such as "1 minute"'
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if it fails, or if any part of a sweep does."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lexiloupe").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except LexiloupeError as error:
        logger.error("%s", error)
        return 1
    return 0
