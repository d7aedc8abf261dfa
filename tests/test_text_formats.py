"""Reading and writing the text formats. All malformed lines here are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from gridloom.sources import graphs, matrices, points
from gridloom.sources.archives import restore_text
from gridloom.sources.text import (
    InvalidInputError,
    InvalidLinePolicy,
    read_tuples,
    write_tuples,
)
from tests.comparison import assert_rows
from tests.files import read_part_file_lines, write_text_file
from tests.settings import settings

VALID_POINT_LINES = {
    "1,2": (1.0, 2.0),
    " \t+1.5\t , -2.5e+1 ": (1.5, -25.0),
    ".5,5.": (0.5, 5.0),
    "1E2,0,": (100.0, 0.0),
    "3,4,größe," + "x" * 30000: (3.0, 4.0),
    "1e-999,0.1": (0.0, 0.1),
}
MALFORMED_POINT_LINES = [
    "",
    " \t",
    "x,y",
    "1",
    "1,",
    ",1",
    "1;2",
    '"1","2"',
    "NaN,1",
    "1,-Infinity",
    "1e999,1",
    "−1,2",
    "1d,2f",
    "0x1p3,1",
    "١,2",
    "1 1,2",
    "1,2 ",
    "\x0b1,2",
    ".,1",
    "1e,2",
]
VALID_ADJACENCY_LINES = ["5,7,7,5", "0", "+005,-03,,,", f"{2**63 - 1},{-(2**63)}"]
MALFORMED_ADJACENCY_LINES = [
    "",
    ",",
    "# note",
    "1,,2",
    " 1,2",
    "1\t2",
    "1,2.0",
    "1,-",
    f"1,{2**63}",
]


def test_point_lines_are_parsed_or_quarantined(spark, tmp_path):
    input_path = write_text_file(
        tmp_path, [*VALID_POINT_LINES, *MALFORMED_POINT_LINES, "1,2"]
    )
    points_df = points.read_points(
        spark, input_path, InvalidLinePolicy(f"{tmp_path}/kept")
    )
    assert_rows(points_df, [*VALID_POINT_LINES.values(), (1.0, 2.0)])
    quarantined_rows = spark.read.parquet(f"{tmp_path}/kept/point").collect()
    assert sorted(row.line for row in quarantined_rows) == sorted(MALFORMED_POINT_LINES)
    assert all(row.file.endswith(input_path) for row in quarantined_rows)


@pytest.mark.parametrize(
    "read", [points.read_points, points.read_centroids, graphs.read_adjacency]
)
def test_strict_mode_error_reports_invalid_line(spark, tmp_path, read):
    with pytest.raises(InvalidInputError, match="1 invalid .* 1,abc"):
        read(
            spark,
            write_text_file(tmp_path, ["1,2", "1,abc"]),
            InvalidLinePolicy(strict=True),
        )


def test_second_run_preserves_previously_quarantined_lines(spark, tmp_path):
    for line in ("first", "second"):
        points.read_points(
            spark,
            write_text_file(tmp_path, [line], line),
            InvalidLinePolicy(f"{tmp_path}/kept"),
        )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/kept/*").select("line"),
        [("first",), ("second",)],
    )


@pytest.mark.parametrize("model_limit", ["2", "50000"])
def test_centroids_are_numbered_in_file_order_across_splits(
    spark, tmp_path, model_limit
):
    input_dir = tmp_path / "centroids"
    write_text_file(input_dir, ["x,y", *[f"{-n},0" for n in range(10)]], "a.txt")
    write_text_file(input_dir, [f"{-n},0" for n in range(10, 200)], "b.txt")
    conf = {
        "spark.sql.files.maxPartitionBytes": "100",
        "spark.gridloom.maxModelRows": model_limit,
    }
    with settings(spark, conf):
        centroids_df = points.read_centroids(spark, str(input_dir))
        assert_rows(centroids_df, [(n, float(-n), 0.0) for n in range(200)])


def test_centroid_round_trip_preserves_precision(spark, table, tmp_path):
    rows = [
        (0, 0.1 + 0.2, 5e-324),
        (1, -1.7976931348623157e308, 1 / 3),
        (2, 2e-3, 1e21),
    ]
    points.write_centroids(
        table(rows, "cid long, x double, y double"), f"{tmp_path}/out", ["cid"]
    )
    assert [
        tuple(row) for row in points.read_centroids(spark, f"{tmp_path}/out").collect()
    ] == rows


def test_adjacency_lines_are_merged_per_vertex_or_quarantined(spark, tmp_path):
    long_line = ",".join(map(str, range(9, 50000)))
    input_path = write_text_file(
        tmp_path, [*MALFORMED_ADJACENCY_LINES, *VALID_ADJACENCY_LINES, long_line]
    )
    expected = [
        (5, [7, 7, 5, -3], 0),
        (0, [], 1),
        (2**63 - 1, [-(2**63)], 3),
        (9, list(range(10, 50000)), 4),
    ]
    assert_rows(
        graphs.read_adjacency(spark, input_path, InvalidLinePolicy(f"{tmp_path}/kept")),
        expected,
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/kept/graph").select("line")
    assert_rows(quarantined_df, [(line,) for line in MALFORMED_ADJACENCY_LINES])


@pytest.mark.usefixtures("shuffled")
@pytest.mark.parametrize("split_hubs", [False, True])
def test_adjacency_round_trip(spark, table, tmp_path, split_hubs):
    edges = [(1, n) for n in range(100, 0, -1)] + [(1, 9), (2, -1), (2, 2)]
    edges_df = table([*edges, (2, None), (3, None)], "src long, dst long")
    graphs.write_adjacency(
        graphs.edges_to_adjacency(edges_df, split_hubs), f"{tmp_path}/out"
    )

    hub_lines = [
        line for line in read_part_file_lines(tmp_path / "out") if line.startswith("1,")
    ]
    assert (len(hub_lines) > 1) == split_hubs
    actual_df = graphs.adjacency_to_edges(
        graphs.read_adjacency(spark, f"{tmp_path}/out")
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter([*edges, (3, None)])


def test_only_malformed_matrix_fields_are_parsed_as_null(spark, tmp_path):
    expected = {
        " +1 ,\t02, 7.5E-1 ,note": (1, 2, 0.75),
        "": (None, None, None),
        "i,j,v": (None, None, None),
        "1,2": (1, 2, None),
        ",2,3": (None, 2, 3.0),
        "1.0,?,3": (None, None, 3.0),
        f"{2**63},1,1e999": (None, 1, None),
        '"1,2,3': (None, 2, 3.0),
        "1,2,NaN": (1, 2, None),
    }
    assert_rows(
        matrices.read_matrix(spark, write_text_file(tmp_path, expected)),
        expected.values(),
    )


def test_matrix_round_trip_preserves_nulls(spark, table, tmp_path):
    rows = [(2**62, -1, 1e-7), (None, 1, None), (None, None, None)]
    matrices.write_matrix(table(rows, "i long, j long, v double"), f"{tmp_path}/out")
    assert ",1," in read_part_file_lines(tmp_path / "out")
    assert_rows(matrices.read_matrix(spark, f"{tmp_path}/out"), rows)


def test_tuple_round_trip(spark, table, tmp_path):
    write_tuples(table([(-1, 2.5)], "a long, b double"), f"{tmp_path}/out")
    assert read_part_file_lines(tmp_path / "out") == ["(-1,2.5)"]
    assert_rows(read_tuples(spark, f"{tmp_path}/out", "a long, b double"), [(-1, 2.5)])


def test_restore_text_orders_by_non_contiguous_line_numbers(spark, table):
    archive_df = table(
        [(-3 * n, f"{n},0") for n in range(50)], "line_no long, line string"
    )
    restored_df = points.read_centroids(
        spark, restore_text(archive_df.repartition(5), keep_order=True)
    )
    assert_rows(restored_df, [(49 - n, float(n), 0.0) for n in range(50)])
