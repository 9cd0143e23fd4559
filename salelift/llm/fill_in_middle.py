"""Fill-in-middle training texts, cut from texts stored as seekable compressed frames.

A text is stored as independent zstandard frames, each with the number of characters
before it.  To take a stretch of the text, only the frames that hold it are decompressed,
one at a time, so a text of any length needs the memory of one frame.  The rearranged text
is stored the same way; the original is rebuilt from it by seeking behind its marks.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import zstandard
from pyspark.sql import DataFrame, SparkSession

from salelift.llm.common import map_rows, read, written

#: Characters (code points) in a frame.
FRAME_CHARS = 65_536
#: Marks before the three parts of a rearranged text.
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
#: Percent of texts left as they are, and percent of the others that begin with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

FRAMES = "n_chars bigint, frames array<struct<first:bigint,data:binary>>"


class FrameStore:
    """Packs texts into frames and reads stretches of them."""

    def __init__(self, frame_chars: int = FRAME_CHARS):
        self.frame_chars = frame_chars
        self.compress, self.decompress = zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress

    def pack(self, pieces: Iterable[str]) -> tuple[int, list[tuple[int, bytes]]]:
        """The length of the joined pieces and their frames, each as (characters before it, compressed text)."""
        frames, first, held = [], 0, ""
        for piece in pieces:
            for start in range(0, len(piece), self.frame_chars):
                held += piece[start:start + self.frame_chars]
                if len(held) >= self.frame_chars:
                    frames.append((first, self.compress(held[:self.frame_chars].encode())))
                    first, held = first + self.frame_chars, held[self.frame_chars:]
        if held:
            frames.append((first, self.compress(held.encode())))
        return first + len(held), frames

    def stretch(self, frames: list[dict], start: int, stop: int) -> Iterator[str]:
        """The characters from ``start`` up to ``stop``, frame by frame."""
        at = bisect_right(frames, start, key=lambda frame: frame["first"]) - 1
        while start < stop:
            text = self.decompress(frames[at]["data"]).decode()
            first = frames[at]["first"]
            yield text[start - first:stop - first]
            start, at = first + len(text), at + 1

    def marks(self, frames: list[dict], length: int) -> dict[str, int]:
        """Where each mark first stands in the text, also across two frames."""
        found, before, tail = {}, 0, ""
        for piece in self.stretch(frames, 0, length):
            seen = tail + piece
            for mark in MARKS:
                if mark not in found and mark in seen:
                    found[mark] = before - len(tail) + seen.index(mark)
            before, tail = before + len(piece), seen[-2:]
        return found


def store_frames(docs: DataFrame, frame_chars: int = FRAME_CHARS) -> DataFrame:
    """doc_id, ``n_chars`` and ``frames`` of every row's whole text; a null text is stored as an empty one, without frames."""

    def prepare():
        store = FrameStore(frame_chars)
        return lambda doc_id, text: [(doc_id, *store.pack([text or ""]))]

    return map_rows(docs.select("doc_id", "text"), prepare, f"doc_id bigint, {FRAMES}")


def fill_in_middle(stored: DataFrame, seed: int = 1, frame_chars: int = FRAME_CHARS) -> DataFrame:
    """Rearrange stored texts: prefix, suffix, middle (form ``psm``) or suffix, prefix, middle (``spm``), each behind its mark.

    Adds ``n`` (the text's length), ``form`` and the lengths of prefix and middle; ``n_chars``
    and ``frames`` hold the rearranged text.  Cuts and form depend on seed and doc_id alone, so rows
    that share an id are cut by the same numbers.  Empty texts, texts that hold a mark and a tenth of
    the others stay as they are (``plain``, lengths null).
    """

    def prepare():
        store = FrameStore(frame_chars)

        def rearrange(doc_id, n, frames):
            key = f"{seed}:{'' if doc_id is None else doc_id}"
            digest = hashlib.sha256(key.encode()).digest()
            one, other, form, first = (int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))
            if not n or form % 100 >= 100 - PLAIN_PERCENT or store.marks(frames, n):
                return [(doc_id, n, "plain", None, None, n, [(f["first"], f["data"]) for f in frames])]
            start, stop = sorted((one % (n + 1), other % (n + 1)))
            parts = [(PREFIX, 0, start), (SUFFIX, stop, n), (MIDDLE, start, stop)]
            suffix_first = first % 100 < SUFFIX_FIRST_PERCENT
            if suffix_first:
                parts[:2] = parts[1::-1]
            pieces = (chain([mark], store.stretch(frames, *ends)) for mark, *ends in parts)
            return [(doc_id, n, "spm" if suffix_first else "psm", start, stop - start, *store.pack(chain.from_iterable(pieces)))]
        return rearrange

    return map_rows(stored.select("doc_id", "n_chars", "frames"), prepare,
                    f"doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, {FRAMES}")


def original(store: FrameStore, form: str, length: int, frames: list[dict]) -> Iterator[str]:
    """The text before it was rearranged, piece by piece, from the rearranged one and its form."""
    if form == "plain":
        return store.stretch(frames, 0, length)
    starts = sorted((place, mark) for mark, place in store.marks(frames, length).items())
    parts = {mark: (place + len(mark), end) for (place, mark), (end, _) in pairwise([*starts, (length, None)])}
    return chain.from_iterable(store.stretch(frames, *parts[mark]) for mark in (PREFIX, MIDDLE, SUFFIX))


def texts(rearranged: DataFrame, restored: bool = False) -> DataFrame:
    """doc_id and ``text`` of every row: the rearranged text or, with ``restored``, the original."""

    def prepare():
        store = FrameStore()
        return lambda doc_id, form, length, frames: [
            (doc_id, "".join(original(store, form if restored else "plain", length, frames)))]

    return map_rows(rearranged.select("doc_id", "form", "n_chars", "frames"), prepare, "doc_id bigint, text string")


def document_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cut lengths and digests of every document's rearranged and restored text."""

    def prepare():
        store = FrameStore()

        def digest(pieces):
            sha = hashlib.sha256()
            for piece in pieces:
                sha.update(piece.encode())
            return sha.hexdigest()

        return lambda *row: [(*row[:5], digest(store.stretch(row[6], 0, row[5])), digest(original(store, row[2], *row[5:])))]

    stored = written(store_frames(read(spark, data_dir, "documents")), "text-frames")
    return map_rows(fill_in_middle(stored), prepare, "doc_id bigint, n bigint, form string, prefix_chars bigint, "
                    "middle_chars bigint, output_sha256 string, restored_sha256 string")
