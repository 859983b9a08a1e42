"""Jobs, point-in-time replays, the feature store and ready-made reports."""
