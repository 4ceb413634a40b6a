"""DataFrame -> DataFrame operators over panels, feeds and feature tables."""
