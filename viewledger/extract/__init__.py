"""Extract raw records from the platform's API.

Each fetch extracts one channel: the channel page identifies the uploads playlist, playlist pages list its video IDs,
and video pages return details for up to 50 videos each. Responses are logged before they are parsed.
"""
