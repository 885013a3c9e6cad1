"""Scan rows delivered as folders of CSV files.

Files are UTF-8 and comma-separated, each with a header row.  A bare NA is a
missing value.  Texts stand in double quotes, with inner quotes doubled and
line breaks allowed; a quoted text is never missing, be it "NA" or empty.
Spark's own CSV reader takes a quoted NA for a missing value, so rows are
parsed with Arrow.

Files may have any size: Spark divides large ones, and a task parses its part
batch by batch.  A part can begin within a quoted text, which shows only once a
line ends outside of quotes whichever way it began, mostly the first one.  The
lines up to there and a row left unfinished at the end are set aside and put
together file by file.

Columns are known by name.  Lines with too many or too few fields and values
that do not fit their declared type never stop a load: they come back as
rejected lines with the file they stand in.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.session import run_folder
from scanpanel.sources.scans import SCAN_SCHEMA, SchemaMismatch, nan_as_null

#: Rows that a parsing task hands on at once.
PARSED_ROWS = 10_000

_FIELD = r'(?:"(?:[^"]|"")*"(?:[^",\r][^,\r]*)?|[^",\r][^,\r]*)?'
#: Lines that end outside of quotes, if they begin outside or within them.
_CLOSED = rf"\A{_FIELD}(?:[,\r]{_FIELD})*\z"
_CLOSED_WITHIN = rf'\A(?:[^"]|"")*"(?:[^",\r][^,\r]*)?(?:[,\r]{_FIELD})*\z'


def parse_file(file: str, content: bytes, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of one CSV file with every value as text; a line that is no row fills only ``line``."""
    broken = []

    def keep(row: csv.InvalidRow) -> str:
        broken.append(row.text)
        return "skip"

    def batch(columns: list, lines: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*columns, pa.array([file] * len(lines), pa.string()), lines], names=[*names, "file", "line"])

    if not content.strip():
        return
    try:
        rows = csv.read_csv(
            pa.BufferReader(content),
            csv.ReadOptions(use_threads=False, block_size=len(content) + 1),
            csv.ParseOptions(newlines_in_values=True, invalid_row_handler=keep),
            csv.ConvertOptions(
                check_utf8=False, column_types={n: pa.string() for n in names}, include_columns=names,
                null_values=["NA"], strings_can_be_null=True, quoted_strings_can_be_null=False,
            ),
        )
    except KeyError as error:
        raise SchemaMismatch(f"{file}: {error}") from error
    for part in rows.to_batches(max_chunksize=PARSED_ROWS):
        yield batch(part.columns, pa.nulls(part.num_rows, pa.string()))
    if broken:
        yield batch([pa.nulls(len(broken), pa.string())] * len(names), pa.array(broken, pa.string()))


class _Part:
    """Lines of one part of a file on their way to whole rows."""

    def __init__(self, file: str, start: int, header: bytes | None):
        self.file, self.start, self.header = file, start, header
        #: Whether the next line begins within quotes, had the part begun outside or within them.
        self.states = (False, start > 0)
        self.synchronised = start == 0
        self.head: list[bytes] = []
        self.unfinished: list[bytes] = []

    def whole_rows(self, lines: pa.Array) -> list[bytes]:
        """The rows that end in these lines, from where it is certain that a row begins."""
        closed, texts = pc.match_substring_regex(lines, _CLOSED), lines.to_pylist()
        if self.synchronised and not self.states[0] and pc.all(closed).as_py():
            return texts
        rows = []
        for text, outside, within in zip(texts, closed.to_pylist(), pc.match_substring_regex(lines, _CLOSED_WITHIN).to_pylist()):
            self.states = tuple(not (within if state else outside) for state in self.states)
            if not self.synchronised:
                self.head.append(text)
                self.synchronised = not any(self.states)
                continue
            self.unfinished.append(text)
            if not self.states[0]:
                rows.append(b"\n".join(self.unfinished))
                self.unfinished = []
        return rows

    def parsed(self, lines: pa.Array, names: list[str]) -> Iterator[pa.RecordBatch]:
        rows = self.whole_rows(lines)
        if self.header is None:
            at = next((i for i, row in enumerate(rows) if row.strip()), None)
            if at is None:
                return
            self.header, rows = rows[at], rows[at + 1 :]
        yield from parse_file(self.file, b"\n".join([self.header, *rows, b""]), names)

    def pieces(self) -> list[tuple[int, bytes | None, bytes]]:
        """What is left over at both ends, numbered in the order of the file."""
        ends = enumerate((self.head, self.unfinished))
        return [(2 * self.start + i, self.header, b"\n".join(lines)) for i, lines in ends if lines]


def _headers(texts: DataFrame) -> dict[str, bytes]:
    """The header row of each file, which parts after the first one need; equal ones are one object."""
    named = F.col("start") == 0
    for name in sorted(SCAN_SCHEMA.names, key=len, reverse=True):
        named = named & F.contains("value", F.lit(name.encode()))
    first = texts.withColumn("order", F.monotonically_increasing_id()).where(named).groupBy("file").agg(F.min_by("value", "order").alias("header"))
    return {file: bytes(r["header"]) for r in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect() for file in r["files"]}


def _typed(texts: DataFrame, *more: str) -> DataFrame:
    """Parsed texts as the declared columns, with what does not fit them."""
    names = SCAN_SCHEMA.names
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in SCAN_SCHEMA.fields}
    unfit = F.concat_ws(", ", *(F.when(F.col(n).isNotNull() & typed[n].isNull(), F.lit(n)) for n in names))
    problem = F.when(F.col("line").isNotNull(), F.lit("fields")).when(unfit != "", unfit)
    return texts.select(
        *(typed[n].alias(n) for n in names),
        problem.alias("problem"),
        F.when(problem.isNotNull() | F.col("piece").isNotNull(), F.col("file")).alias("file"),
        F.when(problem.isNotNull(), F.coalesce("line", F.to_json(F.struct(*names)))).alias("line"),
        *more,
    )


def delivered_lines(spark: SparkSession, folder: str, staging: str | None = None) -> DataFrame:
    """All lines of a delivery: the declared columns, and for a line that does not fit them ``problem``, ``file`` and ``line``.

    ``problem`` is NULL for a row that fits.  Otherwise it is 'fields' for a
    wrong number of fields, or names the columns whose values do not fit;
    ``line`` is then the delivered line, or its values by column as JSON.

    The files are parsed once, into a typed table in the new folder
    ``staging``, by default one under the shared checkpoint folder.
    """
    names, staging = SCAN_SCHEMA.names, staging or run_folder(spark, "csv_lines")
    texts = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    headers = _headers(texts)
    left_over = {"at": pa.int64(), "header": pa.binary(), "piece": pa.binary()}
    schema = pa.schema([(n, pa.string()) for n in [*names, "file", "line"]] + list(left_over.items()))

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, *(pa.nulls(batch.num_rows, t) for t in left_over.values())], schema=schema)

    def pieces(part: _Part) -> pa.RecordBatch:
        found = [dict(zip(("file", *left_over), (part.file, *piece))) for piece in part.pieces()]
        return pa.RecordBatch.from_pylist(found, schema=schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = None, None
        for batch in batches:
            done = 0
            for (file, start), same in groupby(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                if (file, start) != at:
                    if part:
                        yield pieces(part)
                    if start and file not in headers:
                        raise SchemaMismatch(f"{file}: no line names all declared columns")
                    at, part = (file, start), _Part(unquote(file), start, headers[file] if start else None)
                n = sum(1 for _ in same)
                yield from map(rows, part.parsed(batch.column(0).slice(done, n), names))
                done += n
        if part:
            yield pieces(part)

    def parse_left_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                content = b"\n".join([r["header"] or b"", *(p["piece"] for p in r["pieces"]), b""])
                yield from map(rows, parse_file(r["file"], content, names))

    columns = ", ".join([*(f"{n} string" for n in [*names, "file", "line"]), "at long, header binary, piece binary"])
    parts = [f"{staging}/rows", f"{staging}/rows_across_parts"]
    _typed(texts.mapInArrow(parse, columns), *left_over).write.parquet(parts[0])
    stored = spark.read.parquet(parts[0])
    across = stored.where("piece IS NOT NULL").groupBy("file").agg(
        F.max("header").alias("header"), F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("pieces")
    )
    _typed(across.mapInArrow(parse_left_over, columns), *left_over).write.parquet(parts[1])
    return spark.read.schema(stored.schema).parquet(*parts).where("piece IS NULL").drop(*left_over)


def fitting_rows(lines: DataFrame) -> DataFrame:
    """The scan rows among delivered lines; NaN is read as NULL."""
    return nan_as_null(lines.where(F.col("problem").isNull()).select(*SCAN_SCHEMA.names))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The lines that do not fit the declared columns: file, line, problem."""
    return lines.where(F.col("problem").isNotNull()).select("file", "line", "problem")
