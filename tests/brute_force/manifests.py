"""Recursive reference implementations for validating and flattening manifests."""

import json
import math
from collections.abc import Iterator
from typing import NamedTuple

_NON_FINITE_SENTINEL = "\0non-finite"


class ValidationResult(NamedTuple):
    status: str
    n_replaced: int | None = None
    contents: dict | None = None


def validate_manifest(text: str | bytes | None) -> ValidationResult:
    try:
        parsed = json.loads(
            text.decode("utf-8") if isinstance(text, bytes) else text or "",
            parse_constant=lambda _: _NON_FINITE_SENTINEL,
            parse_float=lambda number: (
                float(number) if math.isfinite(float(number)) else _NON_FINITE_SENTINEL
            ),
        )
    except ValueError:
        return ValidationResult("malformed")
    if not isinstance(parsed, dict):
        return ValidationResult("not_object")
    fragments = json.dumps(parsed).split(json.dumps(_NON_FINITE_SENTINEL))
    return ValidationResult(
        "scrubbed" if fragments[1:] else "kept",
        len(fragments) - 1,
        json.loads("null".join(fragments)),
    )


def text_or_none(value) -> str | None:
    return value if isinstance(value, str) else None


def unfold(node: dict, path: str | None, node_id: str = "0") -> Iterator[tuple]:
    descendants = []
    match node:
        case {"upstream_manifests": list(entries)}:
            for index, entry in enumerate(entries):
                match entry:
                    case {"contents": dict(child)}:
                        descendants += unfold(
                            child, text_or_none(entry.get("path")), f"{node_id}.{index}"
                        )
    yield node_id, node_id.count("."), path, text_or_none(
        node.get("step")
    ), not descendants
    yield from descendants
