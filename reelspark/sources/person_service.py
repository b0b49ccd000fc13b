"""A client of the REST service that holds person details."""

from __future__ import annotations

import threading
from dataclasses import dataclass
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from urllib.parse import urlsplit


@dataclass(frozen=True)
class PersonService:
    """Where and how person details are requested: ``GET {base_url}/person/{id}``.

    Pass it to :func:`reelspark.operators.enrich.fetch_details`, which opens one
    session per task and closes it at the end.
    """
    base_url: str
    token: str | None = None
    timeout: float = 30.0

    def open(self) -> PersonSession:
        return PersonSession(self)


class PersonSession:
    """Requests of one task; each of its threads keeps a connection open between requests."""

    def __init__(self, service: PersonService) -> None:
        self.service, self.url = service, urlsplit(service.base_url)
        self.headers = {"Accept": "application/json"}
        if service.token:
            self.headers["Authorization"] = f"Bearer {service.token}"
        self._own, self._all = threading.local(), []

    def connect(self) -> HTTPConnection:
        kind = HTTPSConnection if self.url.scheme == "https" else HTTPConnection
        return kind(self.url.netloc, timeout=self.service.timeout)

    def __call__(self, person_id: int) -> tuple[int, str]:
        """Status and body of one request."""
        connection = getattr(self._own, "connection", None)
        if connection is None:
            connection = self._own.connection = self.connect()
            self._all.append(connection)
        try:
            connection.request("GET", f"{self.url.path.rstrip('/')}/person/{person_id}", headers=self.headers)
            answer = connection.getresponse()
            return answer.status, answer.read().decode("utf-8")
        except (OSError, HTTPException):
            connection.close()  # reopened by the next request
            raise

    def __enter__(self) -> PersonSession:
        return self

    def __exit__(self, *_: object) -> None:
        for connection in self._all:
            connection.close()
