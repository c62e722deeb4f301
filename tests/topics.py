"""Helpers that write small hand-built topic dumps for tests."""

import datetime as dt
import json
import os

from eventide.sources.topics import ENVELOPE

T0 = dt.datetime(2026, 5, 4, 10, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def payload_date(ts: dt.datetime) -> str:
    hour = ts.hour % 12 or 12
    return f"{ts.strftime('%b')} {ts.day}, {ts.year} {hour}:{ts.minute:02d}:{ts.second:02d} {'AM' if ts.hour < 12 else 'PM'}"


def write_topic(spark, folder: str, name: str, rows: list[tuple]) -> None:
    """rows: (log_offset, log_time, msg_key, msg_value); the partition is derived from the key."""
    full = [(off, (hash(key) % 6) if key is not None else off % 6, t, key, val) for off, t, key, val in rows]
    spark.createDataFrame(full, ENVELOPE).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def purchase(customer="CU1", first="Ann", last="Lee", card="1111-2222-3333-4444", item="Mug", dept="Coffee",
             employee="123456", quantity=1, price=4.0, date=None, zip_code="00123", store="000001", **extra) -> str:
    obj = {"firstName": first, "lastName": last, "customerId": customer, "creditCardNumber": card, "itemPurchased": item,
           "department": dept, "employeeId": employee, "quantity": quantity, "price": price,
           "purchaseDate": payload_date(date or T0), "zipCode": zip_code, "storeId": store}
    obj.update(extra)
    return json.dumps({k: v for k, v in obj.items() if v is not None})


def trade(symbol="AAAA", industry="Rail", shares=100, price=10.0, customer="C1", ts=None, sector="Industrials", purchase=True) -> str:
    obj = {"symbol": symbol, "sector": sector, "industry": industry, "shares": shares, "sharePrice": price,
           "customerId": customer, "transactionTimestamp": payload_date(ts) if ts else None, "purchase": purchase}
    return json.dumps({k: v for k, v in obj.items() if v is not None})
