"""Plain-Python readings of the report layout rules, used as brute-force references."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

TRAILERS = ("Total Service Time:", "Next Scheduled Maintenance:", "Warranty Status:", "Technician Signature:", "Report Filed:")
HEADING = re.compile(r"^[A-Z0-9 /&-]+:$")
TOKEN = re.compile(r"[^\W]+", re.UNICODE)


def lines(content: str) -> list[str]:
    return [line[:-1] if line.endswith("\r") else line for line in content.split("\n")]


def labelled(content: str, label: str):
    for line in lines(content):
        if line.startswith(label + ":"):
            value = line[len(label) + 1 :].strip(" ")
            return value or None
    return None


def first_date(value):
    if value is None:
        return None
    m = re.search(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value)
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(0))
    except ValueError:
        return None


def first_number(value):
    if value is None:
        return None
    m = re.search(r"[0-9]+(?:\.[0-9]+)?", value)
    return float(m.group(0)) if m else None


def first_timestamp(value):
    if value is None:
        return None
    m = re.search(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", value)
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(0), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def fields(file_name: str, content: str) -> tuple:
    return (
        file_name,
        labelled(content, "Report ID"),
        first_date(labelled(content, "Service Date")),
        labelled(content, "Technician"),
        labelled(content, "Service Type"),
        first_number(labelled(content, "Total Service Time")),
        first_date(labelled(content, "Next Scheduled Maintenance")),
        first_timestamp(labelled(content, "Report Filed")),
    )


def sections(content: str) -> list[tuple[int, str, str]]:
    ls = lines(content)
    out = []
    for i, line in enumerate(ls):
        if HEADING.match(line.rstrip(" ")):
            body = []
            for nxt in ls[i + 1 :]:
                if HEADING.match(nxt.rstrip(" ")) or nxt.startswith(TRAILERS):
                    break
                body.append(nxt)
            while body and not body[0].strip():
                body.pop(0)
            while body and not body[-1].strip():
                body.pop()
            out.append((len(out) + 1, line.rstrip(" ")[:-1], "\n".join(body)))
    return out


def normalised(text: str) -> str:
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", text.lower())


def mentioned(content: str, phrases, section=None) -> list[str]:
    if section is None:
        texts = [content]
    else:
        texts = [body for _, name, body in sections(content) if name.lower() == section.lower()]
    hay = [normalised(t) for t in texts]
    return sorted({p for p in phrases if any(normalised(p) in h for h in hay)})


COSTS = (
    "Planned maintenance cost",
    "Estimated emergency repair cost",
    "Cumulative maintenance cost",
    "Estimated replacement cost",
)


def costs(content: str):
    found = []
    for label in COSTS:
        value = None
        for line in lines(content):
            m = re.match(r"- " + re.escape(label) + r": *\$([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?", line)
            if m:
                value = Decimal(m.group(1).replace(",", "") + (m.group(2) or "")).quantize(Decimal("0.01"))
                break
        found.append(value)
    return found


def tokens(text: str) -> list[str]:
    return re.findall(r"[^\W]+", (text or "").lower())
