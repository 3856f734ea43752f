"""Tests for row numbering across files, regardless of file names and input partitioning."""

from ordermill.sources.lines import with_row_numbers
from tests.support import collect_sorted_rows, settings, total_of, write_text

FILES, LINES = 5, 4000


def test_assigns_row_numbers_without_shuffling_rows(spark, tmp_path, as_on_large_data):
    folder = tmp_path / "lines"
    for file_index in range(FILES):
        # Spark reads larger files first, so partition order differs from file name order.
        lines = (
            f"{file_index * LINES + line_index + 1:0{6 + file_index}}\n"
            for line_index in range(LINES)
        )
        write_text(folder / f"{file_index}.csv", "".join(lines))
    uneven_split_conf = {
        "spark.sql.files.maxPartitionBytes": "25k",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, uneven_split_conf), total_of(
        spark, "shuffleWriteRecords"
    ) as get_shuffled_count:
        numbered_df = with_row_numbers(
            spark.read.schema("value bigint").csv(str(folder))
        )
        assert collect_sorted_rows(numbered_df) == [
            (n, n) for n in range(1, FILES * LINES + 1)
        ]
        assert get_shuffled_count() < 100
