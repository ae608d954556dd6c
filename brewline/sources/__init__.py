"""Sources: landed feed tables and the raw file formats they come from."""

from brewline.sources.landed import FEEDS, landed_path, read_landed

__all__ = ["FEEDS", "landed_path", "read_landed"]
