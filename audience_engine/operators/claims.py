"""Claims: one run of a campaign at a time, on shared storage.

A claim is a numbered file that only one run can create. Its holder renews it while it works, so the
claim of a run that died expires and the next number can be taken. The number also fences: a run
that comes back after its claim expired sees a higher one and sends nothing more.

Local disks and HDFS create a file for one caller only. An object store must support conditional
writes for this.
"""

from __future__ import annotations

import contextlib
import dataclasses
import datetime as dt
import re
import threading
import time
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import SparkSession

from audience_engine.functions.executor import ship_by_value
from audience_engine.sources.shared_files import open_storage, qualified, write_whole

ship_by_value(__name__)

EXPIRES_AFTER = 300.0


class CampaignBusy(RuntimeError):
    """Another run of the campaign holds its claim."""


@dataclasses.dataclass(frozen=True)
class Claim:
    """Claim ``number`` in ``folder``, a qualified path that the executors can read."""

    folder: str
    number: int

    def name(self, kind: str = "claim", number: int | None = None) -> str:
        return f"{kind}-{self.number if number is None else number:010d}"

    def held(self) -> bool:
        """Whether no later run has taken the campaign over."""
        storage, folder = open_storage(self.folder)
        return storage.get_file_info(f"{folder}/{self.name(number=self.number + 1)}").type == fs.FileType.NotFound


def _create(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file unless it exists."""
    if path.startswith("file:"):
        try:
            with open(open_storage(path)[1], "x") as out:
                out.write(text)
        except FileExistsError:
            return False
        return True
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        out = where.getFileSystem(spark._jsc.hadoopConfiguration()).create(where, False)
    except Exception as exc:
        if "AlreadyExists" not in str(exc):
            raise
        return False
    out.write(bytearray(text.encode()))
    out.close()
    return True


def take(spark: SparkSession, folder: str, expires_after: float = EXPIRES_AFTER) -> Claim:
    """The next claim in ``folder``, or ``CampaignBusy`` if the last one is in use."""
    folder = qualified(spark, folder)
    storage, path = open_storage(folder)
    storage.create_dir(path, recursive=True)
    seen: dict[int, dict[str, dt.datetime]] = {}
    for file in storage.get_file_info(fs.FileSelector(path)):
        if found := re.fullmatch(r"(claim|renewed|released)-(\d+)", file.base_name):
            seen.setdefault(int(found[2]), {})[found[1]] = file.mtime
    last = max(seen, default=0)
    if last and "released" not in seen[last]:
        age = dt.datetime.now(dt.timezone.utc) - max(seen[last].values())
        if age.total_seconds() < expires_after:
            raise CampaignBusy(f"claim {last} in {folder} is in use")
    claim = Claim(folder, last + 1)
    if not _create(spark, f"{folder}/{claim.name()}", uuid.uuid4().hex):
        raise CampaignBusy(f"claim {last + 1} in {folder} was just taken")
    return claim


@contextlib.contextmanager
def claimed(spark: SparkSession, folder: str, expires_after: float = EXPIRES_AFTER) -> Iterator[Claim]:
    """Hold a claim for the duration of a ``with`` block."""
    claim = take(spark, folder, expires_after)
    storage, path = open_storage(claim.folder)
    done = threading.Event()

    def renew() -> None:
        while not done.wait(expires_after / 3):
            # A missed renewal is made up for by the next one.
            with contextlib.suppress(OSError):
                write_whole(storage, f"{path}/{claim.name('renewed')}", str(time.time()).encode())

    renewing = threading.Thread(target=renew, daemon=True)
    renewing.start()
    try:
        yield claim
    finally:
        done.set()
        renewing.join()
        write_whole(storage, f"{path}/{claim.name('released')}", b"")
