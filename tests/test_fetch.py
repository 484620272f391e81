"""Test the fetcher against a fake API. The URL and API key are also fake, and no network requests are sent."""

import json
from types import SimpleNamespace

import pytest
import requests

from tests.helpers import make_channel_item, make_playlist_item, make_video_item
from viewledger.extract import api
from viewledger.extract.api import ApiClient, HttpTransport
from viewledger.schemas import CHANNEL_PAGES, CHANNEL_SCOPE, PLAYLIST_PAGES, VIDEO_PAGES

VIDEO_COUNTS = {
    "large": 175,
    "empty": 0,
    "looping": 80,
    "cut listing": 60,
    "failing details": 3,
}


def fake_api(endpoint, parameters):
    if endpoint == "channels":
        if parameters["id"] == "silent":
            return None, None
        return 200, json.dumps(
            {
                "items": (
                    [make_channel_item(parameters["id"])]
                    if parameters["id"] in VIDEO_COUNTS
                    else []
                )
            }
        )
    if endpoint == "videos":
        video_ids = parameters["id"].split(",")
        if len(video_ids) > 50 or video_ids[0].startswith("failing"):
            return 503, "{}"
        return 200, json.dumps(
            {"items": [make_video_item(video_id) for video_id in video_ids]}
        )
    channel_id = parameters["playlistId"].removeprefix("uploads of ")
    offset = int(parameters.get("pageToken", 0))
    page = {
        "items": [
            make_playlist_item(f"{channel_id}{i}")
            for i in range(offset, min(offset + 40, VIDEO_COUNTS[channel_id]))
        ]
    }
    if offset + 40 < VIDEO_COUNTS[channel_id] or channel_id == "looping":
        page["nextPageToken"] = "40" if channel_id == "looping" else str(offset + 40)
    return (
        200,
        json.dumps(page)[: 30 if channel_id == "cut listing" and offset else None],
    )


@pytest.mark.parametrize(
    ("statuses", "waits"),
    [
        ([200], []),
        ([404], []),
        ([429, None, 200], [1, 2]),
        ([500, 502, 503, 504], [1, 2, 4]),
    ],
)
def test_retries_only_transient_errors_with_exponential_backoff(
    monkeypatch, statuses, waits
):
    sleep_calls, status_iter = [], iter(statuses)
    monkeypatch.setattr(api, "time", SimpleNamespace(sleep=sleep_calls.append))
    response = ApiClient(lambda endpoint, parameters: (next(status_iter), "{}")).get(
        "videos", id="v1"
    )
    assert ([*response["retried_statuses"], response["http_status"]], sleep_calls) == (
        statuses,
        waits,
    )


def test_http_transport_sends_api_key_and_returns_no_status_on_timeout(monkeypatch):
    sent_requests = []

    def fake_get(session, url, params, timeout):
        sent_requests.append((url, params))
        if len(sent_requests) > 1:
            raise requests.Timeout
        return SimpleNamespace(status_code=200, content="été".encode())

    monkeypatch.setattr(requests.Session, "get", fake_get)
    transport = HttpTransport("https://api.invalid/v1/", "made-up-key")
    assert [transport("videos", {"id": "v1"}) for _ in range(2)] == [
        (200, "été"),
        (None, None),
    ]
    assert sent_requests[0] == (
        "https://api.invalid/v1/videos",
        {"id": "v1", "key": "made-up-key"},
    )
    assert "made-up-key" not in repr(transport)
