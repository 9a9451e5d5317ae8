"""IP-to-country geolocation: a persistent cache in front of a pluggable resolver."""
