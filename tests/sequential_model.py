"""Brute-force, one-row-at-a-time model of the enrichment, used as a test oracle.

It walks the cleaned first arrivals in seq order and keeps per-user and
per-country state in dicts, exactly as the definitions read.
"""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd


def clean_first_arrivals(payments: pd.DataFrame) -> pd.DataFrame:
    h = payments.sort_values("seq", kind="mergesort").drop_duplicates("tx_id", keep="first").copy()
    for c in ("amount_usd", "lat", "lon"):
        h[c] = h[c].astype("float64").where(h[c].notna(), 0.0)
    h["device_id"] = h["device_id"].where(h["device_id"].notna() & (h["device_id"] != ""), "unknown_device")
    h["ip"] = h["ip"].where(h["ip"].notna() & (h["ip"] != ""), "0.0.0.0")
    return h.reset_index(drop=True)


def round_half_away(x: float, nd: int = 2) -> float:
    if x != x or math.isinf(x):
        return x
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-nd), rounding=ROUND_HALF_UP))


def half_away(q: Fraction, nd: int = 2) -> float:
    """Exact rational q rounded to nd decimals, half away from zero."""
    scaled = abs(q) * 10 ** nd
    n = int(scaled + Fraction(1, 2))
    return (n if q >= 0 else -n) / 10 ** nd


def haversine(lat1, lon1, lat2, lon2):
    r = 6371.0
    dlat = math.radians(lat2 - lat1)
    dlon = math.radians(lon2 - lon1)
    a = min(math.sin(dlat / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(dlon / 2) ** 2, 1.0)
    return r * (2 * math.atan2(math.sqrt(a), math.sqrt(1 - a)))


def enrich_sequential(h: pd.DataFrame) -> tuple[pd.DataFrame, dict, dict]:
    users: dict = {}
    countries: dict = {}
    out = []
    for r in h.sort_values("seq").itertuples(index=False):
        u = users.get(r.user_id)
        amount = r.amount_usd
        ckey = (r.country is None or (isinstance(r.country, float)), r.country if isinstance(r.country, str) else None)
        cs = countries.get(ckey, (0, 0))
        if u is None:
            prev = (r.lat, r.lon, r.event_time, r.country)
            level = amount
            devices, ips = [], []
        else:
            prev = u["last"]
            level = u["level"]
            devices, ips = u["devices"], u["ips"]
        ratio = round_half_away(amount / level, 2) if (level == level and level > 0) else 1.0
        dist = haversine(prev[0], prev[1], r.lat, r.lon)
        micros = abs((r.event_time - prev[2]) // pd.Timedelta(microseconds=1))
        hours = max(micros / 1e6 / 3600, 0.0001)
        speed = dist / hours
        new_dev = 0 if r.device_id in devices else 1
        new_ip = 0 if r.ip in ips else 1
        pc = prev[3]
        same_country = (pc is None and r.country is None) or (pc is not None and r.country is not None and pc == r.country)
        a_c = round(amount * 100)
        cmean = cs[0] / (cs[1] * 100.0) if cs[1] > 0 else amount
        if cs[1] > 0:
            cavg = half_away(Fraction(cs[0], cs[1] * 100))
            cratio = half_away(Fraction(a_c * cs[1], cs[0])) if cs[0] > 0 else 1.0
        else:
            cavg = round_half_away(amount, 2)
            cratio = 1.0
        out.append(dict(
            tx_id=r.tx_id, prev_lat=prev[0], prev_lon=prev[1], prev_time=prev[2], prev_country=prev[3],
            amount_level=level, amount_ratio=ratio,
            geo_distance=round_half_away(dist, 2), elapsed_hours=hours, geo_speed=round_half_away(speed, 2),
            impossible_travel=int(speed > 900), is_new_device=new_dev, is_new_ip=new_ip,
            device_switch_count=len(devices), ip_switch_count=len(ips),
            country_change=0 if same_country else 1,
            country_avg_amount=cavg,
            user_country_ratio=cratio,
        ))
        new_level = amount if u is None else (level + amount) / 2
        users[r.user_id] = dict(
            last=(r.lat, r.lon, r.event_time, r.country), level=new_level,
            devices=devices + ([r.device_id] if new_dev else []),
            ips=ips + ([r.ip] if new_ip else []))
        countries[ckey] = (cs[0] + a_c, cs[1] + 1)
    return pd.DataFrame(out), users, countries
