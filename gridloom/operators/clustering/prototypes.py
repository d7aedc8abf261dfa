"""Classify points by the tag of their nearest prototype."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridloom.functions.numeric import double_sql, uniform_sql
from gridloom.operators.clustering.kmeans import fit
from gridloom.operators.clustering.nearest import Codebook, filter_valid_points
from gridloom.operators.clustering.quality import cluster_tag_purity
from gridloom.plans.joins import lookup_join
from gridloom.plans.ranking import with_position
from gridloom.plans.scratch import cached, store

# One fold of the training data is held out to choose between the two prototype sets.
_FOLDS = 5
# Sign-test z-score that the k-means prototypes must exceed to replace the grid prototypes.
_SIGNIFICANCE_THRESHOLD = 3


def learn_prototypes(
    training: DataFrame, cell_size: float = 10.0, steps: int = 2
) -> DataFrame:
    """Learn one prototype per cell with its majority tag, as `(cid, x, y, tag, n, purity)`.

    Majority voting reduces label noise. Non-empty grid cells are used unless k-means cells do
    significantly better on a holdout set. K-means is initialised from the grid cell centres plus a
    sample of n ** 0.75 of the n points, so its cells get smaller and hold more points as n grows.
    """
    tagged = (
        filter_valid_points(training)
        .filter("tag IS NOT NULL")
        .select("point_id", "x", "y", "tag")
    )
    with cached(tagged):
        is_holdout = f"pmod(xxhash64(point_id), {_FOLDS}) = 0"
        train = tagged.filter(f"NOT {is_holdout}")
        holdout = tagged.filter(is_holdout)
        sample = train.filter(
            f"{uniform_sql('point_id', 1)} < {max(train.count(), 1) ** -0.25}"
        )
        centres = _grid_cell_centres(train, cell_size)
        codebook = fit(
            train, _build_codebook(centres.union(sample.select("x", "y"))), steps
        )
        if not _is_significantly_better(
            _assign_majority_tags(codebook, train),
            _assign_majority_tags(_build_codebook(centres), train),
            holdout,
        ):
            codebook = _build_codebook(_grid_cell_centres(tagged, cell_size))
        return store(_assign_majority_tags(codebook, tagged)).frame


def classify(points: DataFrame, prototypes: DataFrame) -> DataFrame:
    """Add `predicted` to the valid points; it is null only if there are no prototypes."""
    valid_points = filter_valid_points(points)
    codebook = Codebook(prototypes.selectExpr("cid", "x", "y", "tag AS predicted"))
    if not codebook:
        return valid_points.selectExpr("*", "string(NULL) AS predicted")
    tags = codebook.frame.select("cid", "predicted")
    predicted = lookup_join(
        codebook.assign(valid_points), tags, "cid", "left", rows=len(codebook)
    )
    return predicted.select(*points.columns, "predicted")


def _grid_cell_centres(points: DataFrame, cell_size: float) -> DataFrame:
    # Unlike floor(), this stays a double however large the coordinate is.
    floor_template = "if(rint({0}) > {0}, rint({0}) - 1, rint({0}))"
    size_sql = double_sql(cell_size)
    centres = [
        f"({floor_template.format(f'{axis} / {size_sql}')} + 0.5D) * {size_sql} AS {axis}"
        for axis in "xy"
    ]
    return points.selectExpr(*centres).distinct()


def _build_codebook(positions: DataFrame) -> Codebook:
    """Assign ids in descending `(x, y)` order, so that grid cells include their lower bounds."""
    negated = with_position(
        positions.selectExpr("-x AS x", "-y AS y"), ["x", "y"], "cid"
    )
    return Codebook(negated.selectExpr("cid", "-x AS x", "-y AS y"))


def _assign_majority_tags(codebook: Codebook, tagged: DataFrame) -> DataFrame:
    tag_stats = cluster_tag_purity(codebook.assign(tagged))
    return codebook.frame.join(
        tag_stats.selectExpr("cid", "top_tag AS tag", "n", "purity"), "cid"
    )


def _is_significantly_better(
    candidate: DataFrame, baseline: DataFrame, holdout: DataFrame
) -> bool:
    """Run a sign test on the holdout points that exactly one prototype set classifies correctly."""
    predictions = classify(
        classify(holdout, baseline).withColumnRenamed("predicted", "before"), candidate
    )
    gain = "(int(tag <=> predicted) - int(tag <=> before))"
    net_wins, num_discordant = predictions.selectExpr(
        f"coalesce(sum({gain}), 0)", f"count_if({gain} <> 0)"
    ).first()
    return net_wins > _SIGNIFICANCE_THRESHOLD * num_discordant**0.5
