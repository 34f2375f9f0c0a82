"""Readers: delimited, fixed-width, spreadsheet, archive and feature-JSON inputs."""
