"""Test the file-to-file jobs and their CLI against hand-computed results.

The malformed lines and partially written files are synthetic test data.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from gridloom import cli, folders
from gridloom.jobs import audit, kmeans, multiply, partitioning
from gridloom.plans.scratch import get_scratch_root
from gridloom.sources.archives import restore_text
from gridloom.sources.points import read_points
from gridloom.sources.text import InvalidInputError, InvalidLinePolicy
from tests import brute_force
from tests.comparison import assert_rows
from tests.files import read_part_file_lines, write_text_file

CHAIN_LINES = [f"{n},{n + 1}" for n in range(1, 12)]
SLOW_CONVERGENCE_POINTS = ["0,0", "1,0", "2,0", "3,0", "10,0"]
SLOW_CONVERGENCE_CENTROIDS = ["0,0", "1,0"]


def prepare_kmeans_paths(base_dir, points, centroids):
    input_paths = write_text_file(base_dir, points, "points"), write_text_file(
        base_dir, centroids, "centroids"
    )
    return (*input_paths, f"{base_dir}/out")


def test_step_breaks_ties_by_line_number_and_sorts_output_by_initial_position(
    spark, tmp_path
):
    points = ["0,0", "2,0", "4,0", "6,0", "x,y"]
    centroids = ["4,0", "99,99", "0,0", "4,0"]
    paths = prepare_kmeans_paths(tmp_path, points, centroids)
    assert_rows(kmeans.run_step(spark, *paths), [(0, 4.0, 0.0), (2, 0.0, 0.0)])
    assert read_part_file_lines(tmp_path / "out") == ["0.0,0.0", "4.0,0.0"]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out-quarantine/point").select("line"),
        [("x,y",)],
    )


def test_close_centroids_never_merge(spark, tmp_path):
    paths = prepare_kmeans_paths(tmp_path, ["0,1", "0,1", "0.5,9"], ["0,0", "0.5,10"])
    assert_rows(
        kmeans.run_combined_step(spark, *paths), [(0, 0.0, 1.0, 2), (1, 0.5, 9.0, 1)]
    )


def test_each_iteration_starts_from_previous_centroids(spark, tmp_path):
    centroids = kmeans.run_iterations(
        spark,
        *prepare_kmeans_paths(
            tmp_path, SLOW_CONVERGENCE_POINTS, SLOW_CONVERGENCE_CENTROIDS
        ),
    )
    assert_rows(centroids, [(0, 1.5, 0.0), (1, 10.0, 0.0)])
    assert sorted(read_part_file_lines(tmp_path / "out")) == ["(1.5,0.0)", "(10.0,0.0)"]


def test_job_without_valid_centroids_fails_and_writes_no_output(spark, tmp_path):
    with pytest.raises(InvalidInputError, match="no valid centroid"):
        kmeans.run_step(spark, *prepare_kmeans_paths(tmp_path, ["1,1"], ["x,y"]))
    assert not (tmp_path / "out").exists()


def test_resumed_chain_skips_completed_runs_and_retries_partial_run(spark, tmp_path):
    points, centroids, output = prepare_kmeans_paths(
        tmp_path, SLOW_CONVERGENCE_POINTS, SLOW_CONVERGENCE_CENTROIDS
    )
    kmeans.run_chain(spark, points, centroids, output, runs=1)
    write_text_file(tmp_path / "out" / "run-00002", ["77,77"], "part-00000")
    with pytest.raises(FileExistsError):
        kmeans.run_chain(spark, points, centroids, output, runs=2)

    with pytest.raises(InvalidInputError, match="other input"):
        kmeans.run_chain(spark, centroids, centroids, output, runs=2, resume=True)

    last_run_dir = kmeans.run_chain(
        spark, points, centroids, output, runs=2, resume=True
    )
    assert read_part_file_lines(tmp_path / "out" / "run-00001") == [
        "0.0,0.0",
        "4.0,0.0",
    ]
    assert read_part_file_lines(tmp_path / last_run_dir) == ["1.0,0.0", "6.5,0.0"]


@pytest.mark.parametrize(
    ("lines", "seed_lines", "sizes"),
    [
        pytest.param(
            ["2,3", "1,3", "3,4", "5,6"], 2, {-1: 1, 1: 3, 2: 1}, id="tie, undeclared"
        ),
        pytest.param(["1,2", "2,3"], 2, {1: 1, 2: 2}, id="a seed keeps its label"),
        pytest.param(
            ["0,1", "0,2", "-1,4", "3"], 3, {0: 3, -1: 2}, id="ids 0 and -1, two lines"
        ),
        pytest.param(CHAIN_LINES, 1, {1: 7, -1: 4}, id="six rounds"),
        pytest.param(["no graph"], 10, {}, id="nothing valid"),
    ],
)
def test_propagation(spark, tmp_path, lines, seed_lines, sizes):
    graph_path = write_text_file(tmp_path, lines)
    result = partitioning.run_propagation(
        spark, graph_path, f"{tmp_path}/out", seed_lines=seed_lines
    )
    assert_rows(result, sizes.items())
    assert set(read_part_file_lines(tmp_path / "out")) == {
        f"({label},{size})" for label, size in sizes.items()
    }


def test_bfs_checkpoints_every_round_and_writes_sizes_in_label_order(spark, tmp_path):
    graph_path = write_text_file(tmp_path, ["100", "20", *CHAIN_LINES])
    partitioning.run_bfs(
        spark, graph_path, f"{tmp_path}/state", f"{tmp_path}/out", seed_lines=3
    )
    assert read_part_file_lines(tmp_path / "out") == [
        "-1\t2",
        "1\t9",
        "20\t1",
        "100\t1",
    ]
    for depth in range(9):
        state_df = spark.read.parquet(f"{tmp_path}/state/round-{depth:05d}")
        assert state_df.filter("label = 1").count() == depth + 1


@pytest.mark.usefixtures("shuffled")
def test_bfs_resumes_after_last_complete_round(spark, tmp_path):
    graph_path = write_text_file(tmp_path, CHAIN_LINES[:6])
    scratch_dir = tmp_path / "state"

    def run_rounds(**options):
        return partitioning.run_bfs_rounds(
            spark, graph_path, str(scratch_dir), seed_lines=1, **options
        )

    run_rounds(max_depth=2)
    write_text_file(scratch_dir / "round-00003", ["cut short"], "part-00000.parquet")
    with pytest.raises(FileExistsError):
        run_rounds()

    reached = [(n, 1, n - 1) for n in range(1, 6)]
    assert_rows(run_rounds(max_depth=4, resume=True), [*reached, (6, None, None)])
    round_suffixes = sorted(
        round_dir.name.removeprefix("round-0000")
        for round_dir in scratch_dir.glob("round-*")
    )
    assert round_suffixes == ["0", "1", "2", "3", "3.1", "4"]


@pytest.mark.parametrize(
    ("lines", "seed_lines"), [(["1,2", "2,4"], 1), (["1,2", "2,3"], 2)]
)
def test_bfs_rejects_resume_with_different_graph_or_seeds(
    spark, tmp_path, lines, seed_lines
):
    original_path = write_text_file(tmp_path, ["1,2", "2,3"], "first")
    new_path = write_text_file(tmp_path, lines)
    scratch_dir = f"{tmp_path}/state"
    partitioning.run_bfs_rounds(
        spark, original_path, scratch_dir, seed_lines=1, max_depth=0
    )
    with pytest.raises(InvalidInputError, match="other input"):
        partitioning.run_bfs_rounds(
            spark, new_path, scratch_dir, seed_lines=seed_lines, resume=True
        )


def test_ten_seeds_partition_64_vertices_and_scratch_is_cleaned_up(spark, tmp_path):
    rng = random.Random(64)
    ids = rng.sample(range(60, 200), 64)
    adjacency = {src: [ids[n - 1], *rng.choices(ids, k=3)] for n, src in enumerate(ids)}
    graph_path = write_text_file(
        tmp_path,
        [",".join(map(str, (src, *neighbors))) for src, neighbors in adjacency.items()],
    )
    edges = [(src, dst) for src, neighbors in adjacency.items() for dst in neighbors]
    sizes = Counter(
        label for _, label, _ in brute_force.find_nearest_seeds(edges, ids[:10])
    )
    assert sizes.keys() == set(ids[:10]) and sizes.total() == 64

    scratch_before = folders.list_dir(spark, get_scratch_root(spark))
    bfs_sizes = partitioning.run_bfs(
        spark, graph_path, f"{tmp_path}/state", f"{tmp_path}/searched"
    )
    assert_rows(bfs_sizes, sizes.items())
    assert_rows(
        partitioning.run_propagation(spark, graph_path, f"{tmp_path}/spread"),
        sizes.items(),
    )
    assert folders.list_dir(spark, get_scratch_root(spark)) == scratch_before


def test_lines_with_byte_order_mark_are_quarantined_at_any_position(
    spark, table, tmp_path
):
    lines = ["\ufeff1,1", "2,2", "\ufeff3,3"]
    files = restore_text(
        table(enumerate(lines), "line_no long, line string").coalesce(1)
    )
    assert_rows(
        read_points(spark, files, InvalidLinePolicy(str(tmp_path))), [(2.0, 2.0)]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/point").select("line"), zip(lines[::2]))


def test_multiply_returns_and_writes_overflowed_values(spark, tmp_path):
    left_path = write_text_file(
        tmp_path, ["0,0,1e200", "1,1,1e200", "2,0,1e200", "2,1,1e200", ",0,"], "left"
    )
    right_path = write_text_file(tmp_path, ["0,0,1e200", "1,0,-1e200"], "right")
    product = multiply.run_multiply(spark, left_path, right_path, f"{tmp_path}/out")
    assert_rows(
        product,
        [(0, 0, math.inf), (1, 0, -math.inf), (2, 0, math.nan), (None, 0, None)],
    )
    assert sorted(read_part_file_lines(tmp_path / "out")) == [
        ",0,",
        "0,0,Infinity",
        "1,0,-Infinity",
        "2,0,NaN",
    ]


def matrix_lines(rows):
    entries = ((i, j, v) for i, row in enumerate(rows) for j, v in enumerate(row))
    return [f"{i},{j},{v:.1f}" for i, j, v in entries if v is not None]


def test_multiply_keeps_cells_that_sum_to_zero(spark, tmp_path):
    # A 4x3 and a 3x3 matrix, each with one missing entry, and their product.
    left = [(5, -3, -1), (3, -2, 4), (1, None, 6), (-4, 2, 7)]
    right = [(5, -3, -1), (3, 8, -2), (9, 4, None)]
    product = [(7, -43, 1), (45, -9, 1), (59, 21, -1), (49, 56, 0)]

    left_path = write_text_file(tmp_path, matrix_lines(left), "left")
    right_path = write_text_file(tmp_path, matrix_lines(right), "right")
    multiply.run_multiply(spark, left_path, right_path, f"{tmp_path}/out")
    assert sorted(read_part_file_lines(tmp_path / "out")) == matrix_lines(product)


def test_audit_numbers_lines_across_files(spark, tmp_path):
    write_text_file(tmp_path / "in", ["1,2,3", " "], "a")
    write_text_file(tmp_path / "in", ["1,2", "再測定,2,3", "1,2"], "b")
    report = audit.run_audit(spark, "matrix", f"{tmp_path}/in", f"{tmp_path}/bad")
    assert_rows(report.drop("kind", "file_name"), [(1, 1, 0, None, 5), (0, 0, 3, 2, 7)])
    invalid_df = spark.read.parquet(f"{tmp_path}/bad").select("line_no", "line")
    assert_rows(invalid_df, [(2, "1,2"), (3, "再測定,2,3"), (4, "1,2")])


def test_audit_error_lists_supported_kinds(spark, tmp_path):
    with pytest.raises(InvalidInputError, match="point, graph, matrix"):
        audit.run_audit(
            spark, "vector", write_text_file(tmp_path, ["1"]), f"{tmp_path}/bad"
        )


@pytest.mark.usefixtures("spark")
def test_cli_forwards_options_to_job(tmp_path, capsys):
    paths = prepare_kmeans_paths(
        tmp_path, [*SLOW_CONVERGENCE_POINTS, "n/a"], SLOW_CONVERGENCE_CENTROIDS
    )
    assert cli.main(["kmeans-iterate", *paths, "--strict"]) == 1
    assert "1 invalid point line" in capsys.readouterr().err

    assert (
        cli.main(["kmeans-iterate", *paths, "--steps=2", f"--quarantine={tmp_path}/q"])
        == 0
    )
    assert sorted(read_part_file_lines(tmp_path / "out")) == ["(1.0,0.0)", "(6.5,0.0)"]
    assert (tmp_path / "q" / "point" / "_SUCCESS").exists()


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "command",
    [
        "kmeans-step points centroids",
        "kmeans-step-combined points centroids",
        "kmeans-iterate points centroids",
        "kmeans-chain points centroids",
        "partition-bfs graph scratch",
        "partition-propagate graph",
        "multiply left right",
        "audit point files",
    ],
)
def test_every_job_rejects_existing_output_dir(tmp_path, capsys, command):
    assert cli.main([*command.split(), str(tmp_path)]) == 1
    assert "already exists" in capsys.readouterr().err
