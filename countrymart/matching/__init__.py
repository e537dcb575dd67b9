"""Alias table maintenance: chain resolution, name variant clustering, alias suggestions and rename detection."""
