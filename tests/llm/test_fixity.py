"""Tests that the fixity audit reports exactly the corrupted records, using synthetic archives with injected faults."""

import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from pricetide.llm.archive_bytes import BLOCK_BYTES, ArchiveReader
from pricetide.llm.fixity import MerkleTrees
from pricetide.llm.warc import iter_extents, hash_records, read_replica
from pricetide.sources.tables import create_small_dataframe
from tests.llm.brute_force import sha256
from tests.support import assert_same_rows, rows_of

FILES_SCHEMA = "replica string, file string, content binary"


def make_record(record_id: int, body: bytes, zipped: bool = False) -> bytes:
    header = f"WARC/1.1\r\nWARC-Record-ID: <urn:test:{record_id}>\r\nWARC-Target-URI: http://example.org/{record_id}\r\n"
    record = (
        f"{header}content-length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"
    )
    return gzip.compress(record, mtime=0) if zipped else record


def make_archive_records(count: int, zipped: bool) -> list[bytes]:
    rng = random.Random(count)
    return [
        make_record(record_id, rng.randbytes(rng.randrange(20, 200)), zipped)
        for record_id in range(count)
    ]


def get_record_offset(records: list[bytes], index: int) -> int:
    return sum(map(len, records[:index]))


def corrupt_record(records: list[bytes], index: int) -> bytes:
    content = bytearray(b"".join(records))
    content[get_record_offset(records, index + 1) - 12] ^= 1
    return bytes(content)


@pytest.mark.parametrize("block_bytes", [37, 100_000, BLOCK_BYTES])
@pytest.mark.parametrize("zipped", [False, True])
def test_valid_and_corrupt_extents_cover_file_exactly(zipped, block_bytes):
    bodies = [b"", make_record(9, b"an archive inside an archive"), bytes(5_000_000)]
    first, nested, large = (
        make_record(record_id, body, zipped) for record_id, body in enumerate(bodies)
    )
    parts = [first, b"junk WARC/1. \x1f\x8b\x08", nested, large, first[:-5]]
    reader = ArchiveReader(pa.BufferReader(b"".join(parts)), block_bytes)
    extents = [
        (end - start, fields is not None) for start, end, fields in iter_extents(reader)
    ]
    assert extents == list(
        zip(map(len, parts), [True, False, True, True, False], strict=True)
    )
    digests = [reader.sha256(start, end) for start, end, _ in iter_extents(reader)]
    assert digests == [hashlib.sha256(part).hexdigest() for part in parts]


@pytest.mark.parametrize("zipped", [False, True])
def test_finds_records_across_block_boundaries(zipped):
    record = make_record(1, b"text", zipped)
    for padding_bytes in range(1, 200):
        reader = ArchiveReader(
            pa.BufferReader(bytes(padding_bytes) + record), block_bytes=64
        )
        assert [(start, end) for start, end, _ in iter_extents(reader)] == [
            (0, padding_bytes),
            (padding_bytes, padding_bytes + len(record)),
        ]


def test_streamed_and_in_memory_reads_return_same_records(spark, tmp_path):
    for file_name, zipped in (
        ("50% of #1?.warc", False),
        ("\u00e9t\u00e9 2024.warc.gz", True),
    ):
        (tmp_path / file_name).write_bytes(
            corrupt_record(make_archive_records(100, zipped), 40)
        )
    in_memory_df, streamed_df = (
        read_replica(spark, str(tmp_path), "a", size_limit) for size_limit in (2**30, 0)
    )
    assert [row.content for row in streamed_df.collect()] == [None, None]
    assert hash_records(streamed_df).count() == 200
    assert_same_rows(hash_records(streamed_df), hash_records(in_memory_df))


def test_reads_file_exceeding_spark_binary_size_limit(spark, tmp_path):
    body_bytes = 2**31 + 5
    last_record = make_record(2, b"after the long one")
    header = f"WARC/1.1\r\nContent-Length: {body_bytes}\r\n\r\n".encode()
    with (tmp_path / "sparse.warc").open("wb") as file:
        file.write(header)
        file.seek(len(header) + body_bytes)
        file.write(b"\r\n\r\n" + last_record)
    records_df = hash_records(read_replica(spark, str(tmp_path), "a"))
    first_record_bytes = len(header) + body_bytes + 4
    assert_same_rows(
        records_df.select("offset", "length", "is_record"),
        [(0, first_record_bytes, True), (first_record_bytes, len(last_record), True)],
    )


def test_majority_vote_across_three_replicas_detects_all_corruption_types(
    spark, tmp_path
):
    plain_records = make_archive_records(300, zipped=False)
    gzip_records = make_archive_records(400, zipped=True)
    intact_files = {
        "plain.warc": b"".join(plain_records),
        "2024/zipped.warc.gz": b"".join(gzip_records),
        "safe.warc": plain_records[0],
    }
    overrides_by_replica = {
        "a": {"plain.warc": corrupt_record(plain_records, 7)},
        "b": {
            "2024/zipped.warc.gz": corrupt_record(gzip_records, 250),
            "stray.warc": plain_records[1],
        },
        "c": {"2024/zipped.warc.gz": b"".join(gzip_records[:-1])},
    }
    for replica, overrides in overrides_by_replica.items():
        for file_name, content in (intact_files | overrides).items():
            (tmp_path / f"copy {replica}" / file_name).parent.mkdir(
                parents=True, exist_ok=True
            )
            (tmp_path / f"copy {replica}" / file_name).write_bytes(content)
    a_df, b_df, c_df = (
        read_replica(spark, str(tmp_path / f"copy {replica}"), replica)
        for replica in overrides_by_replica
    )
    trees = MerkleTrees.build(
        a_df.union(b_df).union(c_df),
        list(overrides_by_replica),
        range_bytes=1024,
        fan_out=8,
    )

    is_intact = dict(rows_of(trees.roots().select("file", "is_intact")))
    assert is_intact == {
        file_name: file_name == "safe.warc"
        for file_name in [*intact_files, "stray.warc"]
    }
    expected = [
        (
            "plain.warc",
            get_record_offset(plain_records, 7),
            "a",
            "altered",
            "<urn:test:7>",
            "b",
        ),
        (
            "2024/zipped.warc.gz",
            get_record_offset(gzip_records, 250),
            "b",
            "unreadable",
            "<urn:test:250>",
            "a",
        ),
        (
            "2024/zipped.warc.gz",
            get_record_offset(gzip_records, 399),
            "c",
            "missing",
            "<urn:test:399>",
            "a",
        ),
        ("stray.warc", 0, "b", "unexpected", "<urn:test:1>", None),
    ]
    assert_same_rows(trees.damage().drop("length", "target_uri"), expected)
    assert trees.suspect_records().count() < 0.03 * trees.levels[0].count()


def test_root_hash_is_order_sensitive_and_independent_of_other_files(spark):
    first, second = make_archive_records(2, zipped=False)
    files = [
        ("a", "pair", first + second),
        ("a", "swapped", second + first),
        ("a", "tall", b"".join(make_archive_records(50, zipped=False))),
    ]
    trees = MerkleTrees.build(
        create_small_dataframe(spark, files, FILES_SCHEMA), ["a"], 1024
    )
    records_by_offset = {0: first, len(first): second}
    roots = dict(rows_of(trees.roots().select("file", "roots")))
    leaf_hashes = [
        sha256(f"record,{offset},{len(record)},{hashlib.sha256(record).hexdigest()}")
        for offset, record in records_by_offset.items()
    ]
    assert (
        roots["pair"] == [sha256(",".join(["range", *leaf_hashes]))] != roots["swapped"]
    )


def test_handles_nulls_duplicates_ties_and_empty_tables(spark):
    old_record = make_record(1, b"old")
    new_record = make_record(1, b"new")
    rows = [
        ("a", "tie", old_record),
        ("b", "tie", new_record),
        ("a", "twice", old_record),
        ("a", "twice", old_record),
        ("b", "twice", old_record),
    ]
    rows += [
        ("a", "lost", None),
        ("b", "lost", old_record),
        ("a", "empty", b""),
        ("a", None, old_record),
        (None, "tie", new_record),
    ]
    files_df = create_small_dataframe(spark, rows, FILES_SCHEMA).selectExpr(
        "*", "1 AS digest", "1 AS node"
    )
    findings_df = MerkleTrees.build(files_df, ["a", "b"]).damage()
    assert_same_rows(
        findings_df.select("file", "replica", "finding"),
        [("tie", "b", "altered"), ("lost", "a", "missing")],
    )
    assert MerkleTrees.build(files_df.limit(0), ["a", "b"]).damage().collect() == []
