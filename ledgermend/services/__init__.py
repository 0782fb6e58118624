"""Clients for the posting and decryption services."""

from ledgermend.services.https import HttpService

__all__ = ["HttpService"]
