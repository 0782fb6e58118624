"""HTTP client that POSTs JSON with basic authentication."""

from __future__ import annotations

import base64
import http.client
import socket
import ssl
import threading
from contextlib import suppress
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import SplitResult, unquote, urlsplit, urlunsplit
from urllib.request import getproxies, proxy_bypass

from ledgermend.services.calls import Call, Reply


@dataclass(frozen=True)
class HttpService:
    """Client for one endpoint. The URL and credentials are validated at construction.

    Certificates are always verified, against `ca_file` if set; that file must exist on the
    executors. Connections are pooled per task. Redirects are recorded but not followed, and this
    client never retries, since either could post a payment twice.

    Honors the `https_proxy`, `http_proxy` and `no_proxy` environment variables on the executors.
    """

    url: str
    username: str
    password: str = field(repr=False)
    ca_file: str | None = None
    _idle: list[http.client.HTTPConnection] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        parsed_url = urlsplit(self.url or "")
        if parsed_url.scheme not in ("http", "https") or not parsed_url.hostname:
            raise ValueError("the service needs an http or https URL")
        if not self.username or not self.password:
            raise ValueError("the service needs a user name and a password")

    def __reduce__(self) -> tuple:
        """Exclude open connections when the client is pickled for tasks."""
        return type(self), (self.url, self.username, self.password, self.ca_file)

    def __call__(self, call: Call) -> Reply:
        parsed_url = urlsplit(self.url)
        headers = self._headers(call)
        target = urlunsplit(("", "", parsed_url.path or "/", parsed_url.query, ""))
        if self._proxy and parsed_url.scheme == "http":
            target = f"http://{parsed_url.netloc}{target}"
            headers = headers | self._proxy_headers()
        connection = self._connection(call.timeout)
        # Enforce an overall deadline, since the socket timeout resets whenever data arrives.
        deadline_timer = threading.Timer(call.timeout, _abort_connection, [connection])
        deadline_timer.start()
        try:
            connection.request("POST", target, call.body.encode(), headers)
            response = connection.getresponse()
            reply = Reply(response.status, _read_body_text(response))
        except Exception:
            connection.close()
            raise
        finally:
            deadline_timer.cancel()
        self._idle.append(connection)
        return reply

    @cached_property
    def _proxy(self) -> SplitResult | None:
        parsed_url = urlsplit(self.url)
        proxy = getproxies().get(parsed_url.scheme)
        if not proxy or proxy_bypass(parsed_url.netloc):
            return None
        return urlsplit(proxy if "://" in proxy else f"http://{proxy}")

    def _proxy_headers(self) -> dict[str, str]:
        if not self._proxy.username:
            return {}
        credentials = map(unquote, (self._proxy.username, self._proxy.password or ""))
        return {"Proxy-Authorization": _basic_auth_header(*credentials)}

    def _headers(self, call: Call) -> dict[str, str]:
        return {
            "Authorization": _basic_auth_header(self.username, self.password),
            "Content-Type": "application/json",
            "Idempotency-Key": call.key,
        }

    def _connection(self, timeout: float) -> http.client.HTTPConnection:
        try:
            return self._idle.pop()
        except IndexError:
            parsed_url = urlsplit(self.url)
            proxy = self._proxy
        host_port = (
            (proxy.hostname, proxy.port or 80)
            if proxy
            else (parsed_url.hostname, parsed_url.port)
        )
        if parsed_url.scheme == "http":
            return http.client.HTTPConnection(*host_port, timeout=timeout)
        ssl_context = ssl.create_default_context(cafile=self.ca_file)
        connection = http.client.HTTPSConnection(
            *host_port, timeout=timeout, context=ssl_context
        )
        if proxy:
            connection.set_tunnel(
                parsed_url.hostname, parsed_url.port, self._proxy_headers()
            )
        return connection


def _basic_auth_header(username: str, password: str) -> str:
    return "Basic " + base64.b64encode(f"{username}:{password}".encode()).decode()


def _abort_connection(connection: http.client.HTTPConnection) -> None:
    """Shut down the socket from another thread; `close()` alone would not unblock the call."""
    if sock := connection.sock:
        with suppress(OSError):
            sock.shutdown(socket.SHUT_RDWR)


def _read_body_text(response: http.client.HTTPResponse) -> str:
    body = response.read()
    try:
        return body.decode(
            response.headers.get_content_charset("utf-8"), errors="replace"
        )
    except LookupError:
        return body.decode(errors="replace")
