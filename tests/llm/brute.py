"""Plain single-machine versions of the corpus operators, for comparison on small inputs."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(n: int, linked) -> list[int]:
    """Least index reachable of each of ``n`` points; ``linked(i, j)`` for i < j."""
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(n):
        for j in range(i + 1, n):
            if linked(i, j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(n)]


def simhash(text: str | None) -> int:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    shingles = [" ".join(found[i:i + 3]) for i in range(max(len(found) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def repeated_bytes(texts: list[str | None], length: int = 200) -> list[np.ndarray]:
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if times[d[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append(gone)
    return out


def quality(text: str | None) -> dict:
    text = text or ""
    found = WORD.findall(text)
    windows = defaultdict(list)
    for i in range(len(found) - 2):
        windows[tuple(found[i:i + 3])].append(i)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(found), "word_chars": sum(map(len, found)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({i + k for places in windows.values() if len(places) > 1 for i in places for k in range(3)})}


def luhn(number: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(number)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(_digits(m[0])) <= 19 and luhn(_digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(_digits(m[0])) <= 15),
}
_ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRETS = {
    "assign": (re.compile(_ASSIGN, re.I | re.A), lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def spans(text: str | None, rules: dict, by_kind: bool) -> list[tuple[str, int, int]]:
    found = [(k, m.start(), m.end()) for k, (pattern, valid) in rules.items() for m in re.finditer(pattern, text or "") if valid(m)]
    return found if by_kind else sorted(found, key=lambda s: (s[1], list(rules).index(s[0])))


def written(found: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in found)


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def payload_digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares of the whole by weight 1, 2, 3, stopped at three times each size."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    stopped: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in stopped)
        total = sum(weight[s] for s in names if s not in stopped)
        share = {s: 3.0 * sizes[s] if s in stopped else left * weight[s] / total for s in names}
        above = {s for s in names if s not in stopped and share[s] > 3 * sizes[s]}
        if not above:
            return share
        stopped |= above
