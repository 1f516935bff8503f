"""Texts and rows that are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row long, words string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def rows() -> list[tuple]:
    texts: list[str | None] = [prose(i, 60 + i) for i in range(30)]
    shared = "This very line stands in Many documents"
    texts += [f"{prose(100 + i, 55)}\n {shared.upper() if i % 2 else shared}\t\n{prose(200 + i, 5)}" for i in range(6)]
    texts += [None, "", " \n\t ", "one", "É" * 30 + "\n" + "é" * 30, prose(7, 67), prose(7, 67) + " more", prose(300, 9000)]
    texts += ["stop " * 200, "$$$ | " * 90, "a\x0bb\x0cc\x1fd e", "MIT License and the apache-license, GENERAL public\nlicense"]
    out = [(i, t, ("en", "de", None)[i % 3], f"s{i % 4}" if i % 5 else None, len(t or ""), i, "x") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], out[36], (None, prose(3, 63), "en", "s1", 0, 0, "x"), (None, None, None, None, None, None, None)]
