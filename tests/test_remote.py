"""Tests for retrying failed requests to the tagging service, using mocked responses."""

import io
from email import message_from_string
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from spanloom.sources import remote


def make_http_error(code: int) -> HTTPError:
    return HTTPError("url", code, "refused", None, io.BytesIO())


@pytest.mark.parametrize(
    ("answers", "expected"),
    [
        (["<é/>".encode()], "<é/>"),
        ([make_http_error(429), TimeoutError(), b""], ""),
        ([make_http_error(503), make_http_error(503), make_http_error(503)], None),
        ([make_http_error(404)], None),
        ([b"\xff"], None),
    ],
)
def test_fetch_body_retries_only_transient_errors(monkeypatch, answers, expected):
    pending_responses = list(answers)

    def fake_urlopen(url, timeout):
        if isinstance(response := pending_responses.pop(0), Exception):
            raise response
        return addinfourl(io.BytesIO(response), message_from_string(""), url)

    monkeypatch.setattr(remote.urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(remote, "time", SimpleNamespace(sleep=lambda seconds: None))
    assert remote.fetch_body("url", attempts=3, timeout_seconds=1) == expected
    assert not pending_responses
