"""Read CSV exports as strings, resolving the nine event fields from each file's header."""

import csv
import logging
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from cartwheel.functions.parsing import empty_as_null
from cartwheel.operators.shaping import estimate_size_bytes
from cartwheel.schemas import BIGINT, EVENT_FIELDS, TEXT, columns
from cartwheel.sources.blocks import (
    HASH_COLUMNS,
    SPLIT_KEYS,
    WHOLE_FILE_SPLIT_BYTES,
    compute_file_digests,
    aggregate_digest,
    read_hashed_lines,
    scan_with_fixed_splits,
)
from cartwheel.sources.files import Location, escape_glob
from cartwheel.sources.quoted import read_multiline_records
from cartwheel.sources.tables import create_empty_df

log = logging.getLogger(__name__)

# Flags a row whose line ends with an unclosed quote, which truncates its last value.
OPEN_QUOTE = "open_quote"

_DIGEST_COLUMNS = (*HASH_COLUMNS, "size", "is_record")
_SCAN_SCHEMA = columns(
    file_name=TEXT,
    split_start=BIGINT,
    **dict.fromkeys(EVENT_FIELDS, TEXT),
    **{OPEN_QUOTE: BooleanType()},
)
_QUOTED_PREFIX_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z'
)
# A separator that never occurs in an export, so Spark's CSV reader returns whole lines.
_NO_SEPARATOR = "\x1f\x01\x1e\x02\x1d\x03"
# Files up to this size can be numerous, so Spark tasks read them. A task cannot stop after one
# line, so the driver fetches the headers of larger files with a thread pool.
_SMALL_FILE_BYTES, _HEADER_READERS = 2**20, 32
# Spark packs unsplittable files into slightly more tasks than there are cores, leaving most cores
# idle while the last tasks run. Up to this many files per core, use one task per file instead.
_UNPACKED_FILES_PER_CORE = 8


class InvalidHeaderError(ValueError):
    """A file's header does not contain each of the nine event fields exactly once."""


class CsvFile(NamedTuple):
    """Metadata for a CSV file with a valid header."""

    name: str
    stamp: str
    """Fingerprint of the file's name, size and modification time."""
    digest: str | None
    """Hash of the file's contents only; None unless digests were requested."""
    size: int
    layout: tuple[str, ...]


@dataclass(frozen=True)
class CsvScan:
    """The valid ``files`` at a path, sorted by name, and the reason each other file was skipped."""

    spark: SparkSession
    multi_line: bool
    split_bytes: int | None
    files: list[CsvFile]
    unusable: dict[str, str]

    @property
    def rows(self) -> DataFrame:
        return self.rows_of(self.files)

    def rows_of(self, files: Sequence[CsvFile]) -> DataFrame:
        """Read ``files`` with one scan per header layout, since Spark maps columns by position."""
        scans = [
            self._scan_layout(layout, paths)
            for layout, paths in _group_by_layout(files).items()
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_empty_df(self.spark, _SCAN_SCHEMA)
        )

    def assert_unchanged(self, files: Sequence[CsvFile]) -> None:
        """Raise ``OSError`` if any of the files was modified or replaced since it was scanned."""
        paths = [escape_glob(file.name) for file in files]
        stamps = (
            {row.stamp for row in list_file_stamps(self.spark, paths).collect()}
            if paths
            else ()
        )
        if changed := [file.name for file in files if file.stamp not in stamps]:
            raise OSError(f"changed while being read: {', '.join(changed)}")

    def all_files(self) -> list[CsvFile]:
        """Return all files, or raise ``InvalidHeaderError`` if any was skipped."""
        if self.unusable:
            raise InvalidHeaderError(
                "; ".join(f"{f}: {reason}" for f, reason in self.unusable.items())
            )
        return self.files

    def all_rows(self) -> DataFrame:
        return self.rows_of(self.all_files())

    def _scan_layout(self, layout: tuple[str, ...], paths: list[str]) -> DataFrame:
        cores = self.spark.sparkContext.defaultParallelism
        parse = partial(self._parsed_by_spark, layout, paths)
        if self.multi_line and self.split_bytes:
            rows = read_multiline_records(self.spark, paths, self.split_bytes)
            rows = rows.withColumn(OPEN_QUOTE, F.lit(False))
        elif self.multi_line and 1 < len(paths) <= _UNPACKED_FILES_PER_CORE * cores:
            rows = scan_with_fixed_splits(self.spark, WHOLE_FILE_SPLIT_BYTES, parse)
        else:
            rows = parse(self.spark)
        return rows.select(*SPLIT_KEYS, *_fields(layout), OPEN_QUOTE)

    def _parsed_by_spark(
        self, layout: tuple[str, ...], paths: list[str], spark: SparkSession
    ) -> DataFrame:
        reader = spark.read.options(header=True, recursiveFileLookup=True)
        if self.multi_line:
            schema = _text_schema(layout)
            rows = reader.csv(paths, schema, escape='"', multiLine=True)
            values = _inline_parsed_values(F.array(*schema.names), F.lit(False))
        else:
            rows = reader.csv(paths, "line string", sep=_NO_SEPARATOR, quote="")
            values = _parse_line(F.col("line"), layout)
        return rows.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            values,
        )


def read_hashed_rows(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Read single-line records in one pass for both ``extract_records`` and ``attach_digests``.

    A digest covers every line, so the result includes headers and blank lines. Cache the result.
    """

    def scan_layout(layout: tuple[str, ...], paths: list[str]) -> DataFrame:
        # A carriage return also terminates a record, but is not a line break for the digest.
        segments = F.posexplode(F.split(F.make_valid_utf8("value"), "\r")).alias(
            "piece", "text"
        )
        is_first_segment = F.col("piece") == 0
        text = F.col("text")
        is_record = ~(is_first_segment & F.col("is_first")) & text.rlike(
            r"[^\x00-\x20]"
        )
        return (
            read_hashed_lines(spark, paths)
            .select("*", segments)
            .withColumns(
                {
                    "is_record": is_record,
                    **{h: F.when(is_first_segment, F.col(h)) for h in HASH_COLUMNS},
                }
            )
            .filter(is_first_segment | F.col("is_record"))
            .select(*SPLIT_KEYS, *_DIGEST_COLUMNS, _parse_line(text, layout))
            .select(*SPLIT_KEYS, *_DIGEST_COLUMNS, *_fields(layout), OPEN_QUOTE)
        )

    return reduce(
        DataFrame.union,
        (scan_layout(*group) for group in _group_by_layout(files).items()),
    )


def extract_records(hashed_rows: DataFrame) -> DataFrame:
    """Convert the output of ``read_hashed_rows`` to the records a regular scan would return."""
    return hashed_rows.filter("is_record").drop(*_DIGEST_COLUMNS)


def attach_digests(hashed_rows: DataFrame, files: Sequence[CsvFile]) -> list[CsvFile]:
    """Return ``files``, setting the digest of each one that appears in the hashed rows or lines."""
    digest_rows = (
        hashed_rows.groupBy("file_name", "size").agg(aggregate_digest()).collect()
    )
    digests = {_normalize_uri(row.file_name): row.digest for row in digest_rows}
    return [file._replace(digest=digests.get(file.name, file.digest)) for file in files]


def _group_by_layout(files: Sequence[CsvFile]) -> dict[tuple[str, ...], list[str]]:
    paths_by_layout = defaultdict(list)
    for file in files:
        paths_by_layout[file.layout].append(escape_glob(file.name))
    return paths_by_layout


def _text_schema(layout: tuple[str, ...]) -> StructType:
    unique_names = [
        name if name in EVENT_FIELDS else f"unused_{n}" for n, name in enumerate(layout)
    ]
    return columns(**dict.fromkeys(unique_names, TEXT))


def _parse_line(line: Column, layout: tuple[str, ...]) -> Column:
    schema = _text_schema(layout)
    has_quotes = line.contains('"')
    parsed = F.array(F.from_csv(line, schema.simpleString(), {"escape": '"'}))
    parsed_values = F.transform(
        parsed, lambda row: F.array(*(row[name] for name in schema.names))
    )[0]
    values = F.when(has_quotes, parsed_values).otherwise(F.split(line, ","))
    return _inline_parsed_values(
        values, has_quotes & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    )


def _inline_parsed_values(values: Column, has_open_quote: Column) -> Column:
    return F.inline(
        F.array(F.struct(values.alias("values"), has_open_quote.alias(OPEN_QUOTE)))
    )


def _fields(layout: tuple[str, ...]) -> list[Column]:
    return [
        empty_as_null(F.get("values", layout.index(f))).alias(f) for f in EVENT_FIELDS
    ]


def parse_header(header_line: str | None) -> list[str]:
    """Validate a header line and return its column names in lowercase."""
    names = next(csv.reader([(header_line or "").removeprefix("\ufeff").lower()]), [])
    missing = [field for field in EVENT_FIELDS if field not in names]
    duplicates = [field for field in EVENT_FIELDS if names.count(field) > 1]
    if missing:
        raise InvalidHeaderError(f"the header lacks {', '.join(missing)}")
    if duplicates:
        raise InvalidHeaderError(f"the header repeats {', '.join(duplicates)}")
    return names


def scan_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    multi_line: bool = False,
    split_bytes: int | None = None,
    digests: bool = False,
) -> CsvScan:
    """Scan files, directories or globs into ``SPLIT_KEYS``, the event fields and ``OPEN_QUOTE``.

    Values are kept as written, except that empty and missing ones become null. Set ``multi_line``
    if quoted values contain line breaks. Each file is then read by a single task unless you set
    ``split_bytes``, which requires RFC 4180 quoting. The scan reads the headers, or the full
    contents on the executors if ``digests`` is set, and collects one metadata row per file.
    """
    paths = [path] if isinstance(path, str) else list(path)
    file_metadata = (
        (_read_digests if digests else _read_headers)(spark, paths) if paths else {}
    )
    files, unusable = [], {}
    for name, (stamp, digest, size, header) in sorted(file_metadata.items()):
        try:
            files.append(
                CsvFile(name, stamp, digest, size, tuple(parse_header(header)))
            )
        except InvalidHeaderError as error:
            unusable[name] = str(error)
            log.warning("Left out %s: %s", name, error)
    return CsvScan(spark, multi_line, split_bytes, files, unusable)


def list_file_stamps(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the ``file_name`` and ``stamp`` of each non-empty file without reading its contents."""
    return _list_files(spark, paths).select("file_name", _file_stamp())


def total_bytes(spark: SparkSession, paths: Sequence[str]) -> int:
    """Return the total size of the files under ``paths``, using only the file listing."""
    return (
        estimate_size_bytes(spark.read.text(list(paths), recursiveFileLookup=True))
        if paths
        else 0
    )


def list_paths_excluding_stamps(
    spark: SparkSession, path: str, stamps: DataFrame
) -> list[str]:
    """List the files under ``path`` whose stamp is not in ``stamps``."""
    unmatched_files = list_file_stamps(spark, [path]).join(stamps, "stamp", "left_anti")
    return [
        escape_glob(_normalize_uri(row.file_name)) for row in unmatched_files.collect()
    ]


def _list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return _with_file_metadata(
        spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    )


def _with_file_metadata(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*",
        "_metadata.file_path AS file_name",
        "_metadata.file_size AS size",
        "unix_millis(_metadata.file_modification_time) AS changed",
    )


def _file_stamp() -> Column:
    return F.md5(F.concat_ws(" ", "file_name", "size", "changed")).alias("stamp")


def _first_line(text: Column) -> Column:
    return F.regexp_extract(text, r"\A[^\r\n]*+", 0)


def _read_headers(spark: SparkSession, paths: list[str]) -> dict[str, tuple]:
    whole_files = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    metadata_columns = ("file_name", _file_stamp(), F.lit(None), "size")
    is_small = f"size <= {_SMALL_FILE_BYTES}"
    small_files = (
        _with_file_metadata(whole_files)
        .filter(is_small)
        .select(*metadata_columns, _first_line(F.col("value")))
    )
    input_files = whole_files.inputFiles()
    metadata_rows = small_files.collect()
    if len(metadata_rows) < len(input_files):
        large_files = (
            _list_files(spark, paths)
            .filter(f"NOT {is_small}")
            .select(*metadata_columns)
            .collect()
        )
        with ThreadPoolExecutor(_HEADER_READERS) as pool:
            locations = (
                Location(spark, _normalize_uri(file.file_name)) for file in large_files
            )
            metadata_rows += [
                (*f, line)
                for f, line in zip(
                    large_files, pool.map(Location.first_line, locations)
                )
            ]
    return _index_by_file_name(input_files, metadata_rows)


def _read_digests(spark: SparkSession, paths: list[str]) -> dict[str, tuple]:
    files = compute_file_digests(spark, paths)
    metadata = files.select(
        "file_name", _file_stamp(), "digest", "size", _first_line(F.col("header"))
    )
    return _index_by_file_name(files.inputFiles(), metadata.collect())


def _index_by_file_name(
    input_files: Sequence[str], metadata_rows: Sequence[tuple]
) -> dict[str, tuple]:
    """Map each file name to its stamp, digest, size and first line; empty files get placeholders."""
    defaults = {_normalize_uri(uri): ("", None, 0, None) for uri in input_files}
    return defaults | {
        _normalize_uri(uri): tuple(metadata) for uri, *metadata in metadata_rows
    }


def _normalize_uri(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)
