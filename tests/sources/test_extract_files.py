import csv
import io
import random

import pytest
from pyspark.errors import PySparkException

from hearthline.audits.columns import profile_columns
from hearthline.errors import MissingInputError
from hearthline.queries.ingestion import load_sold_files
from hearthline.schemas import SOLD
from hearthline.sources import csv_files
from hearthline.sources.csv_files import read_csv_files
from hearthline.sources.extract_files import (
    split_into_chunks,
    filter_files_by_glob,
    read_history,
    split_records,
    parse_typed_records,
    unpack_files,
)
from hearthline.sources.untyped import read_with_inferred_schema
from tests.support import (
    assert_same_rows,
    files,
    physical_plan,
    collect_sorted_rows,
    settings,
)

SELECTED_COLUMNS = ("listingkey", "city", "closeprice")


def random_csv(seed, num_records):
    """Return random rows containing delimiters and quotes, and their ``csv.writer`` output."""
    rng = random.Random(seed)
    tokens = ["a", " ", ",", '"', "\n", "\r\n", "\\", "ñ", "🏠", ""]
    rows = [
        [
            "".join(rng.choices(tokens, k=rng.randrange(5)))
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(num_records)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
        [list("abcd"), *rows]
    )
    return rows, buffer.getvalue()


def write_and_read_files(spark, folder, file_contents, **options):
    for name, text in file_contents.items():
        (folder / name).write_bytes(text.encode())
    return read_csv_files(spark, str(folder), "*", **options)


def test_splits_well_formed_csv_into_cells(spark):
    generated_files = {f"file{seed}": random_csv(seed, 50) for seed in range(40)}
    records_df = split_records(
        files(spark, {name: text for name, (_, text) in generated_files.items()})
    )
    assert collect_sorted_rows(records_df) == sorted(
        (name, row) for name, (rows, _) in generated_files.items() for row in rows
    )


@pytest.mark.parametrize("large_file_bytes", [1000, 10**9])
def test_parsing_matches_python_csv_reader_for_any_file_size(
    spark, tmp_path, monkeypatch, large_file_bytes
):
    file_contents = {f"file{seed}": random_csv(seed, 3**seed)[1] for seed in range(8)}
    file_contents["long cell"] = 'a,b\n1,"{}"\n2'.format("line\n\n" * 3000)
    file_contents["broken header"] = 'a,"x\nnote",d\n' + "1,#y,3\n#4,,\n" * 2500
    file_contents["stray quote"] = 'a,b,c\n1,5" pipe,2\n' + '3,"x\r\ny",4\n' * 5000
    expected = [
        (name, *(record.get(field) or "" for field in "abcd"))
        for name, text in file_contents.items()
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", large_file_bytes)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 2000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 700,
    }
    with settings(spark, small_partition_conf):
        records_df = (
            write_and_read_files(spark, tmp_path, file_contents).bind("abcd").fillna("")
        )
        assert ("Exchange" in physical_plan(records_df)) == (large_file_bytes == 1000)
        assert_same_rows(collect_sorted_rows(records_df), expected)


def test_header_exceeding_max_cells_raises_instead_of_truncating(spark, tmp_path):
    file_contents = {"wide": "a,b,c\n1,2,3"}
    assert collect_sorted_rows(
        write_and_read_files(spark, tmp_path, file_contents, max_cells=3).bind("c")
    ) == [("wide", "3")]
    with pytest.raises(PySparkException, match="raise max_cells"):
        write_and_read_files(spark, tmp_path, file_contents, max_cells=2).bind(
            "a"
        ).collect()


def test_infers_schema_across_all_files(spark, tmp_path):
    file_contents = {
        "one": f"n,Price,Days on Market,big,a.b\r\n {2**63 - 1} ,3,x,{2**63},TRUE\r\n-2,N/A,y,1,\r\n",
        "two": "price,unused,price\n3.0,,9\n",
    }
    df = read_with_inferred_schema(write_and_read_files(spark, tmp_path, file_contents))
    assert collect_sorted_rows(df, "n", "price") == [
        (None, 3),
        (-2, None),
        (2**63 - 1, 3),
    ]
    assert collect_sorted_rows(profile_columns(df)) == [
        ("a.b", "boolean", 3, 1, 1, None, None),
        ("big", "double", 3, 2, 2, 1, 2**63),
        ("days on market", "string", 3, 2, 2, None, None),
        ("n", "integer", 3, 2, 2, -2, 2**63),
        ("price", "double", 3, 2, 1, 3, 3),
        ("unused", "empty", 3, 0, 0, None, None),
    ]


def test_ignores_unrelated_files_in_archive(spark, tmp_path):
    archive_df = files(spark, {"sold_1.csv": "ListingKey\n1", "old/notes.bak": "x"})
    archive_df.write.parquet(f"{tmp_path}/extract_files.parquet")
    assert collect_sorted_rows(load_sold_files(spark, str(tmp_path)), "listingkey") == [
        (1,)
    ]


def test_chunks_large_archived_files_at_record_boundaries(spark):
    rows, text = random_csv(1, 100)
    chunks_df = split_into_chunks(
        files(spark, {"f": text}), min_bytes=0, records_per_piece=7
    )
    assert chunks_df.count() == 15
    assert collect_sorted_rows(split_records(chunks_df), "cells") == sorted(zip(rows))


def test_parses_very_long_quoted_cell(spark, tmp_path):
    long_value = 'a "b",\n' * 50_000
    text = 'City\n"{}"\n'.format(long_value.replace('"', '""'))
    assert collect_sorted_rows(split_records(files(spark, {"f": text})), "cells") == [
        ([long_value],)
    ]
    assert collect_sorted_rows(
        write_and_read_files(spark, tmp_path, {"f": text}).bind(["city"])
    ) == [("f", long_value)]


def test_maps_columns_using_per_file_header(spark, tmp_path):
    file_contents = {
        "plain": "ListingKey,City,ClosePrice\n1,Alder,10\n",
        "reordered": "ClosePrice,Extra,ListingKey\r\n\r\n20,x,2\r\n20,x,2",
        "repeated": "\ufeffListingKey,City,City\n3,first,second\n",
        "short": '"listingkey",City,ClosePrice\n4\n5,N/A,"NULL"\n6,5" pipe, 7 \n',
        "header only": "ListingKey\n",
        "empty": "",
    }
    csv_source = write_and_read_files(spark, tmp_path, file_contents)
    assert collect_sorted_rows(
        parse_typed_records(csv_source, SOLD), *SELECTED_COLUMNS
    ) == [
        (1, "Alder", 10),
        (2, None, 20),
        (2, None, 20),
        (3, "first", None),
        (4, None, None),
        (5, None, None),
        (6, '5" pipe', 7),
    ]
    assert csv_source.fields_in_no_header(["city", "latitude"]) == ["latitude"]


def test_selects_files_by_glob_pattern(spark, tmp_path):
    matching_names = ["sold_1.csv", "sold_2 +ñ%20.csv"]
    non_matching_names = [
        "sold_1.csv.bak",
        "Sold_3.csv",
        "resold_4.csv",
        "listing_1.csv",
    ]
    archive_df = files(
        spark, dict.fromkeys(matching_names + non_matching_names, "ListingKey\r\n1\r\n")
    )
    unpack_files(archive_df, str(tmp_path))

    assert sorted(path.name for path in tmp_path.iterdir()) == sorted(
        matching_names + non_matching_names
    )
    assert collect_sorted_rows(
        read_history(spark, str(tmp_path), SOLD), "file_name"
    ) == list(zip(matching_names))
    assert "Exchange" not in physical_plan(read_history(spark, str(tmp_path), SOLD))
    assert collect_sorted_rows(
        filter_files_by_glob(archive_df, SOLD.file_pattern), "file_name"
    ) == list(zip(matching_names))


def test_raises_when_no_files_match(spark, tmp_path):
    with pytest.raises(MissingInputError, match=r"sold_\*\.csv"):
        read_csv_files(spark, str(tmp_path), SOLD.file_pattern)


def test_unpack_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="Not a plain file name"):
        unpack_files(files(spark, {"../escaped.csv": ""}), str(tmp_path / "inner"))
    assert not (tmp_path / "escaped.csv").exists()
