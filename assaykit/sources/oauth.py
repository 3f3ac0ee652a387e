"""Sign REST requests with OAuth 1.0 token credentials (RFC 5849)."""

from __future__ import annotations

import base64
import hmac
import secrets
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, quote, urlsplit

from assaykit.sources.rest import Request, Transport, http_transport

_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


@dataclass(frozen=True)
class TokenCredentials:
    """OAuth consumer key, access token, their secrets, and the realm (account) they belong to."""

    consumer_key: str
    consumer_secret: str = field(repr=False)
    token_id: str
    token_secret: str = field(repr=False)
    realm: str = ""
    digest: str = "sha256"

    def signature(self, method: str, url: str, oauth_params: Mapping[str, str]) -> str:
        """Compute the HMAC signature of a request's method, URL and ``oauth_`` parameters."""
        url_parts = urlsplit(url)
        host = url_parts.netloc.lower().removesuffix(
            _DEFAULT_PORTS.get(url_parts.scheme, "")
        )
        params = [
            *oauth_params.items(),
            *parse_qsl(url_parts.query, keep_blank_values=True),
        ]
        param_string = "&".join(
            map("=".join, sorted(tuple(map(_percent_encode, pair)) for pair in params))
        )
        base_string = _encode_and_join(
            method, f"{url_parts.scheme}://{host}{url_parts.path or '/'}", param_string
        )
        signing_key = _encode_and_join(self.consumer_secret, self.token_secret)
        return base64.b64encode(
            hmac.digest(signing_key, base_string, self.digest)
        ).decode()


def make_signing_transport(
    credentials: TokenCredentials, transport: Transport = http_transport
) -> Transport:
    """Wrap a transport to sign each request with a new nonce, since nonces are single-use."""

    def sign_and_send(request: Request) -> tuple[int, str | None]:
        oauth_params = {
            "oauth_consumer_key": credentials.consumer_key,
            "oauth_token": credentials.token_id,
            "oauth_signature_method": f"HMAC-{credentials.digest.upper()}",
            "oauth_timestamp": str(int(time.time())),
            "oauth_nonce": secrets.token_hex(16),
            "oauth_version": "1.0",
        }
        signature = credentials.signature("POST", request.url, oauth_params)
        signed_params = {
            "realm": credentials.realm,
            **oauth_params,
            "oauth_signature": signature,
        }
        auth_header = "OAuth " + ", ".join(
            f'{name}="{_percent_encode(value)}"'
            for name, value in signed_params.items()
        )
        return transport(
            request._replace(headers={**request.headers, "authorization": auth_header})
        )

    return sign_and_send


def _percent_encode(text: str) -> str:
    return quote(text, safe="")


def _encode_and_join(*parts: str) -> bytes:
    return "&".join(map(_percent_encode, parts)).encode()
