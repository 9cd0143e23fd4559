"""Small made-up tables with odd rows for the training-data operators."""

from __future__ import annotations

DOC = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "river stone amber field cloud copper maple harbor winter lantern meadow signal orchard canyon velvet".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of n words; the same seed gives the same words."""
    state, out = seed * 7919 + 17, []
    for i in range(n):
        state = (state * 1103515245 + 12345) % 2**31
        out.append(WORDS[(state >> 8) % len(WORDS)] + str((state >> 16) % 40))
    return " ".join(out)


def doc_rows() -> list[tuple]:
    """Documents with nulls, empty and white-space texts, repeated rows, repeated ids, copies and one very long text."""
    texts = [prose(1, 80), None, "", " \n\t ", prose(1, 80), "One\x1cword  two\n\nTWO's it'll 12345 €uro 漢字 \U0001F600!!", prose(2, 9000),
             "x" * 5000, prose(3, 60) + "\n" + prose(3, 60), "a b", "A  B", "# $ % | word\nword\nword"]
    rows = [(i, t, "en", f"s{i % 2}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return rows + [rows[0], (None, "no id here", None, None, 3), (3, "same id, other text", None, "s1", None)]
