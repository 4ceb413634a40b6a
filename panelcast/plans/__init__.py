"""End-to-end jobs: raw panels -> feature tables -> forecast -> scores."""
