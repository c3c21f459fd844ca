SELECT version, published_at FROM model_versions
ORDER BY published_at DESC, version DESC LIMIT 1
