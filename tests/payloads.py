"""Synthetic report server responses and a character-by-character reference parser for testing the decoder."""

import base64
import binascii
import re
from xml.etree import ElementTree


def envelope(payload: bytes | str, tag: str = "ns2:reportBytes") -> str:
    encoded = base64.encodebytes(
        payload.encode() if isinstance(payload, str) else payload
    ).decode()
    return f'<Envelope xmlns:ns2="urn:example"><{tag}>\n {encoded}</{tag}></Envelope>'


def responses(
    *entries: str | None | tuple, report: str = "adhoc", first_id: int = 1
) -> list[dict]:
    """Build report_responses rows. Each entry is a response body or a (status, body) tuple."""
    return [
        {
            "response_id": response_id,
            "report_path": f"Custom/Supply/{report}.xdo",
            "requested_at": "2025-01-01",
            **dict(
                zip(
                    ("status", "body"),
                    entry if isinstance(entry, tuple) else (200, entry),
                )
            ),
        }
        for response_id, entry in enumerate(entries, first_id)
    ]


def parse_csv_text(text: str) -> list[list[str]] | None:
    """Return all records, header first, or None if the text is not valid CSV."""
    records = []
    fields = []
    field = ""
    state = "start"
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), None]:
        if state == "quoted":
            if token is None:
                return None
            field, state = (field, "closed") if token == '"' else (field + token, state)
        elif token in (",", "\n", "\r\n", None):
            if token == "," or fields or state != "start":
                fields.append(field)
            if token != "," and fields:
                records.append(fields)
                fields = []
            field, state = "", "start"
        elif token == '"' and state != "bare":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif state == "closed":
            return None
        else:
            field, state = field + token, "bare"
    return records if records and max(map(len, records)) == len(records[0]) else None


def parse_response(
    status: int | None, body: str | None
) -> tuple[str, int | None, list[list[str]] | None]:
    """Return a response's outcome, payload length and parsed records."""
    if status != 200:
        return "failed", None, None
    encoded = "".join(
        (
            body and ElementTree.fromstring(body).findtext(".//{*}reportBytes") or ""
        ).split()
    )
    if not encoded:
        return "no_payload", None, None
    try:
        payload = base64.b64decode(encoded, validate=True)
    except binascii.Error:
        return "bad_base64", None, None
    if outcome := {b"\xd0\xcf\x11\xe0": "spreadsheet", b"PK\x03\x04": "zip"}.get(
        payload[:4]
    ):
        return outcome, len(payload), None
    try:
        records = parse_csv_text(payload.decode("utf-8-sig"))
    except UnicodeDecodeError:
        records = None
    return "loaded" if records else "bad_csv", len(payload), records
