"""Site-specific settings for the archived logs, passed to jobs and operators as arguments."""

# Log lines and traffic records that contain this substring belong to the target site.
TARGET_SITE = "example.org"

# (substring, route) rules for the URL log; the first match wins.
SITE_ROUTES = [("example.org", "org"), ("example.com", "com"), ("example.net", "net")]

# Requests with a referrer under this URL count as internal navigation.
OWN_SITE_URL = "https://shop.example.com/"
