"""Match a later model's themes to an earlier model's so that theme numbers stay stable."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat

from lexiloupe.operators.factorization import Themes
from lexiloupe.operators.term_values import DistributedTermValues
from lexiloupe.operators.themes import ThemeModel
from lexiloupe.session import create_small_df


@dataclass(frozen=True)
class ThemeAlignment:
    """An `earlier` model and a `later` one, reordered so that matched themes share an index.

    `cosines` has a row for each earlier theme and a column for each later one.
    """

    earlier: ThemeModel
    later: ThemeModel
    cosines: np.ndarray

    @classmethod
    def match(cls, earlier: ThemeModel, fitted: ThemeModel) -> ThemeAlignment:
        """Renumber the themes of `fitted` to maximise their total similarity to `earlier`.

        `fitted` must have at least as many themes as `earlier`.
        """
        cosines = theme_cosine_similarities(earlier, fitted)
        matches = solve_linear_assignment(cosines)
        order = [
            *matches,
            *(theme for theme in range(cosines.shape[1]) if theme not in matches),
        ]
        themes = Themes(fitted.factorization.themes.values.pick(order))
        later = replace(
            fitted,
            factorization=replace(fitted.factorization, themes=themes),
            top_terms=[fitted.top_terms[theme] for theme in order],
        )
        return cls(earlier, later, cosines[:, order])

    def pairs(self) -> DataFrame:
        """Pair each later `theme` with its match, or the nearest earlier theme if it `is_new`."""

        def build_row(theme: int) -> tuple:
            is_new = theme >= len(self.cosines)
            earlier_theme = int(self.cosines[:, theme].argmax()) if is_new else theme
            top_term_lists = (
                self.later.top_terms[theme],
                self.earlier.top_terms[earlier_theme],
            )
            terms = ([top.term for top in top_terms] for top_terms in top_term_lists)
            return (
                theme,
                is_new,
                earlier_theme,
                self.cosines[earlier_theme, theme],
                *terms,
            )

        return create_small_df(
            self.later.vectorizer.vocabulary.sparkSession,
            map(build_row, range(self.cosines.shape[1])),
            "theme int, is_new boolean, earlier_theme int, similarity double, "
            "top_terms array<string>, earlier_top_terms array<string>",
        )


def theme_cosine_similarities(
    left_model: ThemeModel, right_model: ThemeModel
) -> np.ndarray:
    """Return the pairwise cosine similarities of two models' themes, over all their terms."""
    left, right = (model.factorization.themes for model in (left_model, right_model))
    left_df = left.values.table.join(left_model.vectorizer.vocabulary, "term_id")
    right_df = right.values.table.join(right_model.vectorizer.vocabulary, "term_id")
    joined_df = left_df.join(
        right_df.select("term", col("values").alias("more")), "term"
    )
    n_left, n_right = len(left.gram), len(right.gram)
    stacked = DistributedTermValues(
        joined_df.withColumn("values", concat("values", "more")), n_left + n_right
    )
    dot_products = stacked.total(lambda _, block: block[:n_left] @ block[n_left:].T)
    return dot_products / np.sqrt(np.outer(left.gram.diagonal(), right.gram.diagonal()))


def solve_linear_assignment(scores: np.ndarray) -> list[int]:
    """Assign a distinct column to each row, maximising the total score.

    Uses the Hungarian algorithm (Kuhn, 1955): rows are added one at a time along the shortest
    augmenting path to an unassigned column.
    """
    n_rows, n_columns = scores.shape
    # A dummy column holds each row until it is assigned a real one.
    costs = np.column_stack([-scores, np.full(n_rows, np.inf)])
    row_potentials = np.zeros(n_rows)
    column_potentials = np.zeros(n_columns + 1)
    assigned_rows = np.full(n_columns + 1, -1)
    for row in range(n_rows):
        assigned_rows[n_columns], column = row, n_columns
        slack = np.full_like(column_potentials, np.inf)
        previous = np.zeros_like(assigned_rows)
        is_unvisited = np.ones(n_columns + 1, bool)
        while (current_row := assigned_rows[column]) >= 0:
            is_unvisited[column] = False
            reduced_costs = (
                costs[current_row] - row_potentials[current_row] - column_potentials
            )
            is_shorter = is_unvisited & (reduced_costs < slack)
            slack[is_shorter], previous[is_shorter] = reduced_costs[is_shorter], column
            column = np.where(is_unvisited, slack, np.inf).argmin()
            row_potentials[assigned_rows[~is_unvisited]] += slack[column]
            column_potentials[~is_unvisited] -= slack[column]
            slack[is_unvisited] -= slack[column]
        while column != n_columns:
            assigned_rows[column], column = (
                assigned_rows[previous[column]],
                previous[column],
            )
    return [assigned_rows.tolist().index(row) for row in range(n_rows)]
