"""Client for the platform's API, with retries. This is the only module that makes network calls."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property

# Retryable HTTP statuses: rate limiting and server errors.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)

# Sends a request to an endpoint and returns (status, body), or (None, None) if there was no response.
Transport = Callable[[str, Mapping[str, str]], tuple[int | None, str | None]]


@dataclass
class HttpTransport:
    """HTTP transport. Each task opens its own connection and reuses it for all its requests."""

    base_url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 30

    def __post_init__(self):
        # Fail fast: a malformed URL would otherwise look like a timeout on every request.
        if not self.base_url.startswith(("https://", "http://")):
            raise ValueError(f"not an HTTP address: {self.base_url}")

    @cached_property
    def _session(self):
        import requests

        return requests.Session()

    def __call__(
        self, endpoint: str, params: Mapping[str, str]
    ) -> tuple[int | None, str | None]:
        url = f"{self.base_url.rstrip('/')}/{endpoint}"
        try:
            response = self._session.get(
                url,
                params={**params, "key": self.api_key},
                timeout=self.timeout_seconds,
            )
        except OSError:
            return None, None
        return response.status_code, response.content.decode(errors="replace")


@dataclass(frozen=True)
class ApiClient:
    """Transport wrapper that retries timeouts and transient errors with exponential backoff."""

    transport: Transport
    retries: int = 3
    first_wait_seconds: float = 1

    def get(self, endpoint: str, **params: str) -> dict:
        """Return the final attempt's `fetched_at`, `http_status` and `body`, plus any earlier `retried_statuses`."""
        (status, body), retried = self.transport(endpoint, params), []
        while len(retried) < self.retries and (
            status is None or status in TRANSIENT_STATUSES
        ):
            time.sleep(self.first_wait_seconds * 2 ** len(retried))
            retried.append(status)
            status, body = self.transport(endpoint, params)
        return {
            "fetched_at": datetime.now(UTC),
            "http_status": status,
            "body": body,
            "retried_statuses": retried,
        }
