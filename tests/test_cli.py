"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from lexiloupe.cli import main
from lexiloupe.settings import RECOMMENDED
from lexiloupe.sources.store import Store
from tests import made_up


@pytest.fixture(scope="module")
def studied(spark, inbox, tmp_path_factory) -> str:
    output = str(tmp_path_factory.mktemp("study"))
    assert main(["study", inbox, output, "--no-tuning", "--count", "3"]) == 0
    return output


def test_ask_predicts_sentiment_and_theme(studied, capsys):
    assert main(["ask", studied, "Fermoir cassé, métal terni !"]) == 0
    result = json.loads(capsys.readouterr().out)
    assert result["predicted"] == "négatif" and "fermoir" in result["theme_name"]


def test_ask_does_not_require_theme_model(data, output, capsys):
    assert main(["train", data.reviews, output, "--kind", "naive_bayes"]) == 0
    assert main(["ask", output, "Fermoir cassé, métal terni !"]) == 0
    assert (
        json.loads(capsys.readouterr().out.splitlines()[-1])["predicted"] == "négatif"
    )


@pytest.mark.parametrize(
    ("command", "name"),
    [
        ("load {inbox} {output}", "loaded_corpus"),
        ("export {reviews} {output}", "clean_corpus"),
        ("vectorize {inbox} {output} --from-csv --min-df 0.05", RECOMMENDED.name),
        (
            "vectorize {studied} {output} --config config_L0_S1_LEM0_NG2",
            "config_L0_S1_LEM0_NG2",
        ),
        (
            "load {inbox} {output} --text-columns corps --label-column produit",
            "loaded_corpus",
        ),
        (
            "vectorize {inbox} {output} --from-csv --unlabelled --config config_L1_S0_LEM0_NG2-5",
            "config_L1_S0_LEM0_NG2-5",
        ),
        ("weigh-csv {studied} config_L1_S1_LEM1_NG1 {inbox} {output}", "new_weights"),
        ("learn-lemmas {reviews} {output}", "learned_lexicon"),
        ("new-themes {studied} {feed} {output} --count 4", "theme_model"),
        ("merge {feed} {output} --start-from {reviews}", "corpus"),
        ("train {reviews} {output} --no-tuning", "sentiment_model"),
        ("train {reviews} {output} --no-tuning --kind linear_svm", "sentiment_model"),
        ("train-features {studied} config_L1_S1_LEM1_NG1 {output}", "sentiment_model"),
        (
            "annotate-features {studied} config_L1_S1_LEM1_NG1 {output}",
            "themed_reviews",
        ),
        ("train-labels {deliveries} {output} --label-column motif", "predicted_labels"),
        ("vectorize {deliveries} {output} --label-column motif", RECOMMENDED.name),
        ("vectorize {feed} {output} --unlabelled", RECOMMENDED.name),
        ("themes {feed} {output} --counts 2", "theme_report"),
        (
            "entities {reviews} {output} --names {tables}/entity_names.parquet",
            "entities",
        ),
        ("evaluate {studied} {inbox} {output}", "evaluation"),
        ("predict {studied} {reviews} {output}", "sentiment"),
        ("themes {reviews} {output} --counts 2 3", "theme_report"),
        ("cluster {reviews} {output} --count 3", "clusters"),
        ("analyze {studied} {feed} {output}", "analysis"),
        ("watch {inbox} {output}", "inbox"),
        ("follow {feed} {output} cleaned", "cleaned_reviews"),
        ("follow {feed} {output} frequencies", "corpus"),
        ("follow {feed} {output} vectors --using {studied}", "review_vectors"),
        ("follow {feed} {output} analysis --using {studied}", "analysed_reviews"),
        ("follow {feed} {output} sentiment --using {studied}", "daily_sentiment"),
        ("follow {feed} {output} drift --using {reviews}", "vocabulary_drift"),
    ],
)
def test_each_command_commits_its_output(
    spark, data, inbox, studied, tmp_path, output, command, name
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    made_up.write_table(feed_dir / "0.parquet", "new_reviews", made_up.feed())
    inputs = {
        "inbox": inbox,
        "reviews": data.reviews,
        "tables": Path(data.reviews).parent,
    }
    inputs["deliveries"] = data.location("delivery_reviews")
    paths = {**inputs, "studied": studied, "feed": feed_dir, "output": output}
    assert main([arg.format(**paths) for arg in command.split()]) == 0
    record = Store(spark, output).get(name)
    assert record.read(next(iter(record.tables))).count() > 0


def test_status_lists_published_and_pending_configs(studied, capsys):
    assert main(["status", studied]) == 0
    first_line, *other_lines = capsys.readouterr().out.splitlines()
    assert first_line.startswith(f"{RECOMMENDED.name} 182 documents by")
    assert [line.split()[1] for line in other_lines] == ["pending"] * 23


def test_failures_return_nonzero_exit_code(data, output, capsys):
    assert main(["predict", output, data.reviews, output]) == 1
    assert main(["audit-labels", data.reviews, output, "--threshold", "0.9"]) == 1
    settings_path = data.location("vector_settings")
    assert main(["sweep", data.reviews, output, "--settings-table", settings_path]) == 1
    summary = json.loads(capsys.readouterr().out)
    assert (summary["done"], summary["pending"]) == (4, 5)
