"""Plain-Python versions of the semantics, used as independent references in tests."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


class _Num(str):
    pass


def _reject(token):
    raise ValueError(token)


def decode(value: bytes | None) -> tuple[str | None, bool]:
    """(name, holds a JSON object) under strict JSON rules; numbers keep their text."""
    if value is None:
        return None, False
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None, False
    try:
        doc = json.loads(text, parse_int=_Num, parse_float=_Num, parse_constant=_reject)
    except ValueError:
        return None, False
    if not isinstance(doc, dict):
        return None, False
    name = doc.get("name")
    if isinstance(name, bool):
        return ("true" if name else "false"), True
    if isinstance(name, str):
        return str(name), True
    return None, True


def problem(value: bytes | None) -> str | None:
    if value is None:
        return "null_value"
    if len(value) == 0:
        return "empty"
    try:
        value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    return None if decode(value)[1] else "not_json_object"


_SHORT = {"\b": "\\b", "\t": "\\t", "\n": "\\n", "\f": "\\f", "\r": "\\r", '"': '\\"', "\\": "\\\\"}


def encode(name: str | None) -> bytes:
    """The producer's compact JSON event in UTF-8."""
    if name is None:
        return b'{"name":null}'
    out = []
    for ch in name:
        if ch in _SHORT:
            out.append(_SHORT[ch])
        elif ord(ch) < 0x20:
            out.append("\\u%04X" % ord(ch))
        else:
            out.append(ch)
    return ('{"name":"' + "".join(out) + '"}').encode("utf-8")


_SPLIT = re.compile(r"([^/]*):([+-]?[0-9]+)\Z")


def split_endpoint(e: str | None) -> tuple[str | None, int | None]:
    if e is None:
        return None, None
    colon = e.rfind(":")
    if colon < 0:
        return None, None
    port_text = e[colon + 1 :]
    if not re.fullmatch(r"[+-]?[0-9]+", port_text):
        return None, None
    port = int(port_text)
    if not -(2**31) <= port < 2**31:
        return None, None
    slash = e.rfind("/", 0, colon)
    return e[slash + 1 : colon], port


def first_endpoint(info: str | None) -> str | None:
    try:
        doc = json.loads(info) if info is not None else None
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    eps = doc.get("endpoints")
    if isinstance(eps, list) and eps and isinstance(eps[0], str):
        return eps[0]
    return None


def protocol_endpoint(info: str | None, protocol: str) -> str | None:
    try:
        doc = json.loads(info) if info is not None else None
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("endpoints"), list):
        return None
    for e in doc["endpoints"]:
        if isinstance(e, str) and e.startswith(protocol + "://"):
            return e
    return None


def address(e: str | None) -> str | None:
    host, port = split_endpoint(e)
    return None if port is None else f"{host}:{port}"


def distinct_records(log: list[dict]) -> list[dict]:
    seen = {}
    for r in log:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())
