"""Write one GTFS zip archive per feed.

A zip is a single file, but one feed may account for a large share of the data. Independently
compressed blocks can be concatenated into a valid deflate stream, so CSV part files are compressed
in parallel and the only serial step is copying a feed's blocks into its archive, batch by batch.
The block offsets also allow the archive to be read back in parallel.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeloom.sinks.files import (
    resolve_arrow_path,
    feed_file_uri,
    list_files,
    replacing,
    write_feed_files,
)
from routeloom.sinks.tables import read_stored_table, write_table
from routeloom.workspace import absolute_uri, exists, stage

_PART_NUMBERS = r"(?:^|/)part-(\d+)-[^/]*c(\d+)\.csv$"
_BLOCK = """feed_id string, file_name string, part string, header binary, zip64 boolean,
    size bigint, crc bigint, deflated binary"""
_PLACED_BLOCK = "feed_id string, file_name string, archive string, is_header boolean, offset bigint, length bigint"

_RAW_DEFLATE = -zlib.MAX_WBITS
_FINAL_DEFLATE_BLOCK = b"\x03\x00"
_SIZES_FOLLOW_DATA = 0x08
_DATA_DESCRIPTOR = b"PK\x07\x08"
_CRC32_POLYNOMIAL = 0xEDB88320
_EMPTY_ARCHIVE = b"PK\x05\x06" + bytes(18)
# Well below the 32-bit size limit, in case compression makes a file larger.
_ZIP64_FROM_BYTES = 2**31


def bundle_feeds(
    spark: SparkSession, tables_folder: str, tables: Sequence[str], archive_folder: str
) -> DataFrame:
    """Zip the published ``tables`` of each feed into ``<archive_folder>/<feed_id>.zip``.

    ``<archive_folder>.manifest`` lists the feeds that have an archive. If a feed in the previous
    manifest no longer has any tables, its zip is overwritten with an empty archive.

    Returns the offset and length of each file's blocks within their archive.
    """
    folder_uri = absolute_uri(spark, archive_folder)

    def write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        for feed_id, feed_blocks in groupby(blocks, itemgetter("feed_id")):
            yield pa.RecordBatch.from_pylist(
                _write_archive(folder_uri, feed_id, feed_blocks)
            )

    part_files = list_files(spark, tables_folder, [f"{table}.txt" for table in tables])
    sort_keys = [
        F.regexp_extract("part", _PART_NUMBERS, group).cast("bigint")
        for group in (1, 2)
    ]
    file_size = F.sum("size").over(
        Window.partitionBy(F.regexp_replace("uri", "[^/]*$", ""))
    )
    blocks = stage(
        part_files.filter(F.col("uri").rlike(_PART_NUMBERS))
        .withColumn("zip64", file_size >= _ZIP64_FROM_BYTES)
        .repartition(spark.sparkContext.defaultParallelism, "uri")
        .mapInArrow(_compress_parts, _BLOCK)
        .repartition("feed_id")
        .sortWithinPartitions("feed_id", "file_name", *sort_keys)
        .mapInArrow(write_archives, _PLACED_BLOCK)
    )
    feeds = blocks.select("feed_id", "archive").distinct()
    manifest_path = f"{archive_folder}.manifest"
    if exists(spark, manifest_path):
        removed_feeds = read_stored_table(spark, manifest_path, feeds.schema).join(
            feeds, "feed_id", "left_anti"
        )
        write_feed_files(
            removed_feeds.withColumn("archive", F.lit(_EMPTY_ARCHIVE)),
            "archive",
            archive_folder,
            "zip",
        )
    write_table(feeds, manifest_path)
    return blocks


def describe_archives(blocks: DataFrame) -> DataFrame:
    """Read the archives and return each file's header, record count and non-empty field count."""

    @F.arrow_udf("header string, record_count bigint, filled_fields bigint")
    def inspect_blocks(locations: pa.Array) -> pa.Array:
        stats_fields = {
            "header": pa.string(),
            "record_count": pa.int64(),
            "filled_fields": pa.int64(),
        }
        return pa.array(
            [_inspect_block(**location) for location in locations.to_pylist()],
            pa.struct(stats_fields),
        )

    num_partitions = blocks.sparkSession.sparkContext.defaultParallelism
    return (
        blocks.repartition(num_partitions, "archive", "offset")
        .withColumn(
            "found",
            inspect_blocks(F.struct("archive", "is_header", "offset", "length")),
        )
        .groupBy("feed_id", "file_name")
        .agg(
            F.max("found.header").alias("header"),
            F.sum("found.record_count").alias("record_count"),
            F.sum("found.filled_fields").alias("filled_fields"),
        )
    )


def _compress_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each CSV part into a block, keeping its header separate. Loads one part at a time."""
    for part_file in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, path = resolve_arrow_path(part_file["uri"])
        file_name, feed_folder, part = path.split("/")[-3:]
        with file_system.open_input_stream(path) as stream:
            header, line_end, records = stream.readall().partition(b"\n")
        feed_id = unquote(feed_folder.removeprefix("feed_id="))
        metadata = {
            "feed_id": feed_id,
            "file_name": file_name,
            "part": part,
            "header": header + line_end,
        }
        yield pa.RecordBatch.from_pylist(
            [metadata | {"zip64": part_file["zip64"]} | _compress(records)]
        )


def _compress(data: bytes) -> dict:
    compressor = zlib.compressobj(wbits=_RAW_DEFLATE)
    deflated = compressor.compress(data) + compressor.flush(zlib.Z_FULL_FLUSH)
    return {"size": len(data), "crc": zlib.crc32(data), "deflated": deflated}


def _write_archive(folder_uri: str, feed_id: str, blocks: Iterable[dict]) -> list[dict]:
    archive = feed_file_uri(folder_uri, feed_id, "zip")
    entries, locations = [], []
    with replacing(archive) as stream:
        for file_name, file_blocks in groupby(blocks, itemgetter("file_name")):
            entries.append(zipfile.ZipInfo(file_name))
            metadata = {"feed_id": feed_id, "file_name": file_name, "archive": archive}
            locations += [
                metadata | location
                for location in _write_entry(stream, entries[-1], file_blocks)
            ]
        with zipfile.ZipFile(stream, "w") as central_directory:
            central_directory.filelist.extend(entries)
    return locations


def _write_entry(
    stream: pa.NativeFile, entry: zipfile.ZipInfo, blocks: Iterator[dict]
) -> list[dict]:
    """Write one zip entry: the CSV header once, then every block. Sets the CRC and sizes on ``entry``."""
    entry.compress_type = zipfile.ZIP_DEFLATED
    entry.flag_bits |= _SIZES_FOLLOW_DATA
    entry.external_attr = 0o644 << 16
    entry.header_offset, entry.CRC = stream.tell(), 0
    first = next(blocks)
    stream.write(entry.FileHeader(zip64=first["zip64"]))

    locations = []
    for block in chain([_compress(first["header"]), first], blocks):
        offset = stream.tell()
        length = stream.write(block["deflated"])
        locations.append(
            {"is_header": not locations, "offset": offset, "length": length}
        )
        entry.CRC = combine_crc32(entry.CRC, block["crc"], block["size"])
        entry.file_size += block["size"]
    stream.write(_FINAL_DEFLATE_BLOCK)
    entry.compress_size = stream.tell() - locations[0]["offset"]

    struct_format = "<LQQ" if first["zip64"] else "<LLL"
    stream.write(
        _DATA_DESCRIPTOR
        + struct.pack(struct_format, entry.CRC, entry.compress_size, entry.file_size)
    )
    return locations


def _inspect_block(archive: str, is_header: bool, offset: int, length: int) -> dict:
    file_system, path = resolve_arrow_path(archive)
    with file_system.open_input_file(path) as stream:
        csv_bytes = zlib.decompressobj(_RAW_DEFLATE).decompress(
            stream.read_at(length, offset)
        )
    if is_header:
        return {"header": csv_bytes.decode().rstrip("\n")}
    records = csv.read_csv(
        io.BytesIO(csv_bytes),
        csv.ReadOptions(
            autogenerate_column_names=True, block_size=len(csv_bytes), use_threads=False
        ),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(null_values=[""], strings_can_be_null=True),
    )
    non_null_count = sum(pc.count(column).as_py() for column in records.columns)
    return {"record_count": records.num_rows, "filled_fields": non_null_count}


def combine_crc32(first: int, second: int, second_size: int) -> int:
    """Compute the CRC-32 of two concatenated byte strings from their CRCs and the second one's length."""
    shift = 1 << 23
    while second_size:
        if second_size & 1:
            first = _multiply_polynomials(first, shift)
        shift = _multiply_polynomials(shift, shift)
        second_size >>= 1
    return first ^ second


def _multiply_polynomials(a: int, b: int) -> int:
    """Multiply two polynomials modulo the CRC-32 polynomial. The most significant bit is the constant term."""
    product = 0
    for bit in range(31, -1, -1):
        if a >> bit & 1:
            product ^= b
        b = b >> 1 ^ (_CRC32_POLYNOMIAL if b & 1 else 0)
    return product
