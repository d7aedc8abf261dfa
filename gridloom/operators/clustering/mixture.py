"""2D Gaussian mixture models, fitted by expectation-maximisation (EM) from given centroids.

Each component is parameterised by its principal axes: an `angle` and the variances `var_u` and
`var_v`. A single outlier can elongate a component by a factor of a trillion, and an x/y covariance
matrix would then lose the minor-axis variance to catastrophic cancellation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridloom.functions.numeric import double_sql
from gridloom.operators.clustering.nearest import Codebook, filter_valid_points
from gridloom.plans.model_blocks import ModelBlocks
from gridloom.plans.models import register_module_by_value
from gridloom.plans.scratch import cached

register_module_by_value(__name__)

# The `frame_` columns hold the origin and rotation of the reference frame used to compute moments.
_DENSITY_COLUMNS = ("weight", "x", "y", "angle", "var_u", "var_v")
_FRAME_COLUMNS = ("frame_x", "frame_y", "frame_angle")
_COMPONENT_FRAME_EXPRS = ("x AS frame_x", "y AS frame_y", "angle AS frame_angle")
_MOMENT_COLUMNS = ("share", "u", "v", "uu", "vv", "uv")

_MIN_RESPONSIBILITY = 1e-6
_VALUES_PER_CHUNK = 2**15
# If a second moment exceeds its variance by this factor, recompute moments in the updated frame.
_MAX_CANCELLATION = 1e5
_MAX_REFITS = 2


def gaussian_mixture(
    points: DataFrame,
    centroids: DataFrame,
    rounds: int = 10,
    initial_variance: float = 25.0,
    variance_floor: float = 0.01,
) -> DataFrame:
    """Run exactly `rounds` EM iterations and return `(cid, weight, x, y, var_x, var_y, cov_xy)`.

    Components start at the centroids with equal weights. Each iteration is one pass that sums six
    moments per component; `variance_floor` is then added to both variances, and components with
    negligible total responsibility are dropped.
    """
    initial = Codebook.required(centroids)
    var_sql = double_sql(initial_variance)
    init_exprs = (
        f"1D / {len(initial)} AS weight",
        "0D AS angle",
        f"{var_sql} var_u",
        f"{var_sql} var_v",
    )
    model = ModelBlocks(
        initial.frame.selectExpr("*", *init_exprs).selectExpr(
            "*", *_COMPONENT_FRAME_EXPRS
        )
    )
    with cached(filter_valid_points(points).select("x", "y")) as positions:
        num_points = positions.count()
        for _ in range(rounds):
            model = _run_em_step(positions, model, num_points, variance_floor)
    return model.frame.selectExpr(
        "cid",
        "weight",
        "x",
        "y",
        "var_u * pow(cos(angle), 2) + var_v * pow(sin(angle), 2) AS var_x",
        "var_u * pow(sin(angle), 2) + var_v * pow(cos(angle), 2) AS var_y",
        "(var_u - var_v) * sin(angle) * cos(angle) AS cov_xy",
    )


def _run_em_step(
    positions: DataFrame, model: ModelBlocks, num_points: int, variance_floor: float
) -> ModelBlocks:
    points = positions if model.is_whole else _with_log_density(positions, model)
    schema = ", ".join(
        [
            "cid long",
            *(f"{name} double" for name in (*_FRAME_COLUMNS, *_MOMENT_COLUMNS)),
        ]
    )
    for refits_left in reversed(range(_MAX_REFITS + 1)):
        fitted = ModelBlocks(
            _refit(
                model.meet(points, _compute_moments, schema), num_points, variance_floor
            )
        )
        if not refits_left or fitted.frame.filter("cancelled").isEmpty():
            break
        frames = fitted.frame.select("cid", *_FRAME_COLUMNS)
        model = ModelBlocks(
            model.frame.drop(*_FRAME_COLUMNS)
            .join(frames, "cid", "left")
            .fillna(0, _FRAME_COLUMNS)
        )
    return fitted


def _refit(moments: DataFrame, num_points: int, variance_floor: float) -> DataFrame:
    """Estimate components from moments (M-step). One Jacobi rotation gives the principal axes."""
    averages = [
        expr(f"try_divide(sum({name}), sum(share)) AS {name}")
        for name in _MOMENT_COLUMNS[1:]
    ]
    return (
        moments.groupBy("cid", *_FRAME_COLUMNS)
        .agg(expr("sum(share) AS total"), *averages)
        .filter(f"total >= {_MIN_RESPONSIBILITY}")
        .selectExpr(
            "*", "uu - u * u AS along", "vv - v * v AS across", "uv - u * v AS mixed"
        )
        .selectExpr(
            "*",
            "atan2(if(along < across, -2, 2) * mixed, abs(along - across)) / 2 turn",
        )
        .selectExpr(
            "cid",
            f"total / {max(num_points, 1)} AS weight",
            "frame_x + u * cos(frame_angle) - v * sin(frame_angle) AS x",
            "frame_y + u * sin(frame_angle) + v * cos(frame_angle) AS y",
            "frame_angle + turn AS angle",
            f"greatest(along + tan(turn) * mixed, 0) + {double_sql(variance_floor)} AS var_u",
            f"greatest(across - tan(turn) * mixed, 0) + {double_sql(variance_floor)} AS var_v",
            f"uu > {_MAX_CANCELLATION} * var_u OR vv > {_MAX_CANCELLATION} * var_v AS cancelled",
        )
        .selectExpr("*", *_COMPONENT_FRAME_EXPRS)
    )


def _with_log_density(positions: DataFrame, model: ModelBlocks) -> DataFrame:
    """Return distinct positions with their density over all model blocks, as exp(`top`) * `total`.

    `total` is divided by the position's point count, so its responsibilities sum to that count.
    """
    distinct = positions.groupBy("x", "y").agg(expr("double(count(*)) AS points"))
    partials = model.meet(
        distinct, _block_densities, "x double, y double, top double, total double"
    )
    with_max = partials.selectExpr("*", "max(top) OVER (PARTITION BY x, y) AS highest")
    total = expr("sum(total * exp(top - highest)) AS total")
    return with_max.groupBy("x", "y").agg(expr("max(top) AS top"), total)


def _block_densities(
    batches: Iterator[pa.RecordBatch], model: pa.Table
) -> Iterator[pa.RecordBatch]:
    for points, log_densities in _log_densities(batches, model):
        log_max = log_densities.max(axis=0)
        total = (
            np.exp(log_densities - log_max).sum(axis=0) / points["points"].to_numpy()
        )
        yield pa.record_batch(
            {"x": points["x"], "y": points["y"], "top": log_max, "total": total}
        )


def _compute_moments(
    batches: Iterator[pa.RecordBatch], model: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Compute responsibility-weighted moments in each component's reference frame.

    Responsibilities use log densities, so an outlier whose densities all underflow still counts.
    """
    frame = _to_column_vectors(model, _FRAME_COLUMNS)
    totals = np.zeros((len(_MOMENT_COLUMNS), len(model)))
    for points, log_densities in _log_densities(batches, model):
        if "top" in points.column_names:
            resp = (
                np.exp(log_densities - points["top"].to_numpy())
                / points["total"].to_numpy()
            )
        else:
            resp = np.exp(log_densities - log_densities.max(axis=0))
            resp /= resp.sum(axis=0)
        u, v = _rotate_to_frame(points, *frame)
        weighted = [
            np.einsum("kn,kn->k", resp, term) for term in (u, v, u * u, v * v, u * v)
        ]
        totals += [resp.sum(axis=1), *weighted]
    key_columns = {
        name: model[name].combine_chunks() for name in ("cid", *_FRAME_COLUMNS)
    }
    yield pa.record_batch(key_columns | dict(zip(_MOMENT_COLUMNS, totals)))


def _log_densities(
    batches: Iterator[pa.RecordBatch], model: pa.Table
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of points with the weighted log density for each component and point."""
    weight, mean_x, mean_y, angle, var_u, var_v = _to_column_vectors(
        model, _DENSITY_COLUMNS
    )
    log_peak = np.log(weight) - (np.log(var_u) + np.log(var_v)) / 2
    chunk_size = _VALUES_PER_CHUNK // (len(model) + 1) + 1
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            points = batch[start : start + chunk_size]
            u, v = _rotate_to_frame(points, mean_x, mean_y, angle)
            yield points, log_peak - u * u / (2 * var_u) - v * v / (2 * var_v)


def _rotate_to_frame(
    points: pa.RecordBatch, x: np.ndarray, y: np.ndarray, angle: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    dx = points["x"].to_numpy() - x
    dy = points["y"].to_numpy() - y
    return dx * np.cos(angle) + dy * np.sin(angle), dy * np.cos(angle) - dx * np.sin(
        angle
    )


def _to_column_vectors(model: pa.Table, names: tuple[str, ...]) -> list[np.ndarray]:
    return [model[name].to_numpy()[:, None] for name in names]
