"""``DataFrame -> DataFrame`` transforms. Stateless ones serve batch and streams alike."""
