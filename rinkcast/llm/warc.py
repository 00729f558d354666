"""Store web pages as WARC archives, and read archives back in the order of an index.

Pages are written as one compressed WARC record each, so that any record can be
read alone by its offset. A page whose content another one has already becomes
a revisit record: headers only, naming the record that holds the content.

Reading goes through an index of captures, ordered by URL key and time over all
archives. Each reader sorts the captures it finds into runs of bounded length.
The runs are then merged from outside: sampled splitters cut the order into
ranges, each run sends a slice of sorted blocks to every range it reaches, and
a tree of losers merges a range's slices. When there are more runs than one merge
should take, groups of runs are merged first. A URL with any number of captures
is cut like everything else, as splitters include the time and the place.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkcast.session import reliable_checkpoint

MIN_SHARED_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
RUN_LINES = 100_000
BLOCK_LINES = 1000
RANGE_LINES = 250_000
SAMPLES_PER_RANGE = 8
FAN_IN = 256
LAST = chr(0x10FFFF)  # after every line
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """Host labels from the last to the first, then the path: pages of one site stand together."""
    plain = quote((url or "").strip(), safe="%/:=&?~#+!$,;'@()*[]")
    try:
        parts = urlsplit(plain)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return plain.lower()
    if not host:
        return plain.lower()
    host = ",".join(reversed(host.removeprefix("www.").split(".")))
    place = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return f"{host}{f':{port}' if port not in (None, 80, 443) else ''}){place}".lower()


def _record(row: dict) -> bytes:
    """One WARC record of a page: its HTTP response, or only that response's headers if another record has the content."""
    payload = row["payload"]
    revisit = row["original"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{quote(row['id'])}>" if row["id"] is not None else f"<{uuid.uuid4().urn}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": re.sub(r"\s", lambda m: quote(m[0]), row["url"] or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        head |= {"WARC-Refers-To": f"<urn:page:{quote(row['original'])}>", "WARC-Profile": IDENTICAL}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", captured_at: Column | None = None) -> DataFrame:
    """Write a record per row of ``pages`` into gzipped archives in ``folder``; return their paths (column archive).

    Payloads are UTF-8; null ones are empty. Of rows with equal payloads of
    ``MIN_SHARED_BYTES`` or more, those with the largest id hold the content and
    the others refer to it. Rows without an id hold it only if no equal row has one.
    ``captured_at`` is the time of each capture; where it is missing, that of this job.
    Every task writes its own files, which only count once the task has
    succeeded; ``folder`` must be shared by all executors.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, path, written = None, None, 0
        for batch in batches:
            columns = {c: batch.column(c) for c in ("id", "url", "date", "original")}
            columns["payload"] = batch.column("payload").cast(pa.binary())
            for values in zip(*columns.values()):
                if out is None:
                    path = f"{root}/pages-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.gz"
                    out, written = store.open_output_stream(path, compression=None), 0
                member = gzip.compress(_record({c: v.as_py() for c, v in zip(columns, values)}), mtime=0)
                out.write(member)
                written += len(member)
                if written >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_arrays([pa.array([path])], names=["archive"])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], names=["archive"])

    captured = F.coalesce(*[c for c in [captured_at] if c is not None], F.current_timestamp())
    time = F.date_format(F.to_utc_timestamp(captured, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), time.alias("date"),
                        F.coalesce(F.col(payload_column), F.lit("")).alias("payload"))
    content = F.when(F.octet_length("payload") >= MIN_SHARED_BYTES, F.sha2("payload", 256))
    rows = rows.withColumn("content", content)
    shared = rows.where("content is not null").groupBy("content").agg(F.max("id").alias("holder"), F.count("*").alias("n"))
    records = rows.join(shared.where("n > 1").drop("n"), "content", "left").select(
        F.col("id").cast("string").alias("id"), "url", "date", "payload",
        F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder").cast("string")).alias("original"))
    return reliable_checkpoint(records.mapInArrow(write, "archive string"))


def _members(stream) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member."""
    data, offset = b"", 0
    while data or (data := stream.read(1 << 20)):
        member, parts, used = zlib.decompressobj(31), [], 0
        while not member.eof:
            if not data and not (data := stream.read(1 << 20)):
                raise EOFError(f"the record at {offset} ends early")
            parts.append(member.decompress(data))
            used += len(data) - len(member.unused_data)
            data = member.unused_data
        yield offset, used, b"".join(parts)
        offset += used


def _head(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and what follows the blank line."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def _page(uri: str | None) -> str | None:
    """The page id in a record's name, if it has one."""
    found = re.fullmatch(r"<urn:page:(.*)>", uri or "")
    return found and unquote(found[1])


def _captures(archive: str) -> Iterator[str]:
    """An index line for each response and revisit of an archive: URL key, time, place, and the rest as JSON."""
    store, path = fs.FileSystem.from_uri(archive)
    with store.open_input_stream(path, compression=None) as stream:
        for offset, length, data in _members(stream):
            head, block = _head(data)
            if head.get("warc-type") not in ("response", "revisit"):
                continue
            http, payload = _head(block[:int(head["content-length"])])
            declared = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
            revisit = head["warc-type"] == "revisit"
            digest = declared if revisit else hashlib.sha1(payload).hexdigest()
            about = {
                "id": _page(head["warc-record-id"]), "record_type": head["warc-type"], "payload_digest": digest,
                "payload_bytes": int(http["content-length"]) if revisit else len(payload),
                "refers_to": _page(head.get("warc-refers-to")), "intact": digest == declared,
                "archive": archive, "offset": offset, "length": length}
            time = re.sub(r"\D", "", head["warc-date"])
            yield f"{url_key(head['warc-target-uri'])} {time} {archive.rpartition('/')[2]} {offset:015} {json.dumps(about)}"


def merged(runs: list[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with a tree of losers: a step replays the matches on one way from a leaf to the root."""
    k = len(runs)
    heads = [next(run, LAST) for run in runs] + [""]
    lost = [k] * k  # place 0 has the winner; run k is before all others until each has played

    def replay(run: int) -> None:
        place = (run + k) // 2
        while place:
            if heads[lost[place]] < heads[run]:
                run, lost[place] = lost[place], run
            place //= 2
        lost[0] = run

    for run in reversed(range(k)):
        replay(run)
    while k and heads[lost[0]] != LAST:
        run = lost[0]
        yield heads[run]
        heads[run] = next(runs[run], LAST)
        replay(run)


BLOCKS = "run long, place long, lines array<string>"


def _blocks(run: int, lines: list[str]) -> pa.Table:
    """Sorted lines as rows of at most ``BLOCK_LINES``."""
    starts = range(0, len(lines), BLOCK_LINES)
    return pa.table({"run": pa.array([run] * len(starts), pa.int64()), "place": pa.array(starts, pa.int64()),
                     "lines": pa.array([lines[i:i + BLOCK_LINES] for i in starts], pa.list_(pa.string()))})


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read archives; sort their captures in runs that fit in memory."""
    run, lines = TaskContext.get().partitionId() << 32, []
    for batch in batches:
        for archive in batch.column("archive").to_pylist():
            for line in _captures(archive):
                lines.append(line)
                if len(lines) == RUN_LINES:
                    yield from _blocks(run, sorted(lines)).to_batches()
                    run, lines = run + 1, []
    yield from _blocks(run, sorted(lines)).to_batches()


def _merge_groups(runs: DataFrame, n_groups: int, n_lines: int, n_blocks: int) -> DataFrame:
    """Merge the runs of each group into one, cut into ranges of about ``RANGE_LINES`` lines.

    The driver sees ``SAMPLES_PER_RANGE`` lines for each range, tasks one of them.
    """
    grouped = runs.withColumn("group", F.pmod(F.xxhash64("run"), F.lit(n_groups)))
    n_ranges = -(-n_lines // RANGE_LINES)
    splitters: list[tuple[int, str]] = []
    if n_ranges > 1:
        share = min(1.0, SAMPLES_PER_RANGE * n_ranges / n_blocks)
        drawn = sorted((r.group, r.line) for r in grouped.select("group", F.get("lines", F.lit(0)).alias("line")).sample(share, 1).collect())
        splitters = drawn[::SAMPLES_PER_RANGE][1:]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for run, group, lines in zip(*(batch.column(c).to_pylist() for c in ("run", "group", "lines"))):
                at, part = 0, bisect_left(splitters, (group, lines[0] + "\0"))
                while at < len(lines):
                    inside = part < len(splitters) and splitters[part][0] == group
                    end = bisect_left(lines, splitters[part][1], at) if inside else len(lines)
                    if end > at:
                        out.append((part, group, run, lines[at:end]))
                    at, part = end, part + 1
            columns = list(zip(*out)) or [()] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["part", "group", "run", "lines"])

    def merge(key: tuple, slices: pa.Table) -> pa.Table:
        runs: dict[int, list[list[str]]] = {}
        for run, lines in zip(slices["run"].to_pylist(), slices["lines"].to_pylist()):
            runs.setdefault(run, []).append(lines)
        ordered = [(line for block in sorted(blocks) for line in block) for blocks in runs.values()]
        part, group = (k.as_py() for k in key)
        made = _blocks(group, list(merged(ordered)))
        return made.set_column(1, "place", pa.array([(part << 32) + p for p in made["place"].to_pylist()], pa.int64()))

    slices = grouped.select("run", "group", "lines").mapInArrow(cut, "part long, group long, run long, lines array<string>")
    return reliable_checkpoint(slices.groupBy("part", "group").applyInArrow(merge, BLOCKS))


def capture_index(archives: DataFrame, id_type: str = "long") -> DataFrame:
    """The captures of all ``archives`` (column archive), in one order by URL key, time and place.

    Returns place (the order), url_key, captured_at (yyyyMMddHHmmss, UTC), id, payload_bytes,
    payload_digest (SHA-1, hex), record_type, refers_to, intact (the content has the digest that
    its record states), archive, offset and length. Size and digest are those of the full content,
    for revisits too. Archives have one record in each gzip member; ids are those of
    ``write_archives``, null for other records. No archives give no captures.
    """
    # A number of partitions, as paths are too small for Spark to see how much there is to read.
    readers = archives.select("archive").repartition(max(1, archives.count()))
    runs = reliable_checkpoint(readers.mapInArrow(_sorted_runs, BLOCKS))
    while True:
        n_runs, n_blocks, n_lines = runs.agg(F.count_distinct("run"), F.count("*"), F.coalesce(F.sum(F.size("lines")), F.lit(0))).first()
        n_groups = max(1, -(-n_runs // FAN_IN))
        runs = _merge_groups(runs, n_groups, n_lines, n_blocks)
        if n_groups == 1:
            break
    about = ("id string, payload_bytes long, payload_digest string, record_type string, refers_to string, "
             "intact boolean, archive string, offset long, length long")
    lines = runs.select("place", F.posexplode("lines").alias("at", "line"))
    fields = F.split("line", " ", 5)
    return lines.select((F.col("place") + F.col("at")).alias("place"), fields[0].alias("url_key"), fields[1].alias("captured_at"),
                        F.from_json(fields[4], about).alias("about")).select("place", "url_key", "captured_at", "about.*").withColumns({c: F.col(c).cast(id_type) for c in ("id", "refers_to")})
