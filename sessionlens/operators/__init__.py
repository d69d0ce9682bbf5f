"""DataFrame operators over attempt, feature, request and reply tables."""
