"""Column expressions used by the operators; all run inside the JVM."""
from tidelog.functions.payload import (
    decode_name,
    encode_event,
    event_text,
    is_json_object,
    keyed_name,
    payload_problem,
    random_name,
    render_bytes,
    utf8_text,
    with_decoded,
)

__all__ = [
    "decode_name",
    "encode_event",
    "event_text",
    "is_json_object",
    "keyed_name",
    "payload_problem",
    "random_name",
    "render_bytes",
    "utf8_text",
    "with_decoded",
]
