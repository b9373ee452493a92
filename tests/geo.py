"""Small zone collections built inside the tests."""

import json

from zonelens.sources.tables import ZONE_FEATURES


def square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def features(spark, zones):
    """zones: list of (name, area_text, geometry_type, coordinates) in file order; name None leaves it out."""
    rows = []
    for pos, (name, area, gtype, coords) in enumerate(zones):
        props = {}
        if name is not None:
            props["CNAME_E"] = name
        if area is not None:
            props["Area Sq Km"] = area
        geom = None if gtype is None else {"type": gtype, "coordinates": json.dumps(coords)}
        rows.append((pos, "Feature", props, geom))
    return spark.createDataFrame(rows, ZONE_FEATURES)


def points(spark, pts):
    """Incident rows at (lon, lat) points; acci_x holds the latitude, acci_y the longitude."""
    import datetime as dt
    from zonelens.sources.tables import INCIDENT_REPORTS
    f = (lambda v: None if v is None else float(v))
    rows = [(str(i), "01/01/2024 10:00", "Rear-end collision", f(lat), f(lon), "Minor", dt.datetime(2024, 1, 1, 11), "f1")
            for i, (lon, lat) in enumerate(pts)]
    return spark.createDataFrame(rows, INCIDENT_REPORTS)
