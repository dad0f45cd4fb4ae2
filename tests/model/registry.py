"""In-memory reference implementation of pipeline stages 4 and 5."""

from collections import Counter, defaultdict

from droveway.vocabulary import (
    DIRECTORY_TYPES,
    ENTERPRISE_ID_COLUMNS,
    FARM_ID_COLUMNS,
    SIDES,
    SITE_TYPES,
    SPECIES,
)
from tests.model import files, values


def enrich(mentions, directory):
    entries = {
        (entry["site_type"], entry["unit_id"]): entry for entry in reversed(directory)
    }
    enriched_by_key = {}
    for mention in mentions:
        key = (values.upper(mention["site_type"]), values.clean_id(mention["unit_id"]))
        if None not in key and key not in enriched_by_key:
            row = {
                name: entries.get(key, {}).get(name)
                for name in ("site_name", "lat", "lon")
            }
            row |= {
                "site_type": key[0],
                "unit_id": key[1],
                "named": bool((row["site_name"] or "").strip("-")),
            }
            enriched_by_key[key] = row | {
                "first_row_id": mention["row_id"],
                "adm2": values.parse_integer(mention["adm2"]),
            }
    return list(enriched_by_key.values())


def locate(enriched, centroids):
    rows = [dict(row) for row in enriched if row["named"]]
    for row in rows:
        missing_axes = [axis for axis in ("lat", "lon") if row[axis] is None]
        if not missing_axes:
            row["located_by"] = "directory"
        elif row["adm2"] in centroids:
            row.update(
                {axis: centroids[row["adm2"]][axis] for axis in missing_axes},
                located_by="centroid",
            )
    fallbacks = [
        row
        for site_type in DIRECTORY_TYPES
        for row in rows
        if row["site_type"] == site_type
    ]
    fallbacks = {
        row["adm2"]: row
        for row in reversed(fallbacks)
        if "located_by" in row and row["adm2"] is not None
    }
    for row in rows:
        if "located_by" not in row and (fallback := fallbacks.get(row["adm2"])):
            row.update(lat=fallback["lat"], lon=fallback["lon"], located_by="neighbour")
    return [
        row | {"row_id": row["first_row_id"]} for row in rows if "located_by" in row
    ]


def summary(outcomes):
    groups = defaultdict(Counter)
    for row in outcomes:
        groups[row["source_file"], row["move_date"] and row["move_date"].year][
            row["outcome"]
        ] += 1
    return [
        {
            "source_file": source_file,
            "move_year": year,
            "position": sum(
                name == source_file and (other_year or 10_000) <= (year or 10_000)
                for name, other_year in groups
            ),
            "total": counts.total(),
            "matched": counts["inserted"] + counts["invalid_date"],
            "inserted": counts["inserted"],
            "existing": counts["existing"],
            "errors": counts.total() - counts["inserted"] - counts["existing"],
        }
        for (source_file, year), counts in groups.items()
    ]


def _holders(sites):
    """Map each identifier to its sites, oldest first."""
    index = defaultdict(list)
    for site in sorted(sites, key=lambda site: site["id"]):
        for identifier in site["held"]:
            index[identifier].append(site)
    return dict(index)


class InMemoryRegistry:
    def __init__(self, farms=(), enterprises=(), movements=(), admin_units=()):
        def build_site_record(site, site_id):
            without_nan = {
                name: value if value == value else None for name, value in site.items()
            }
            state = {
                "id": site_id,
                "ref_id": site_id,
                "is_new": False,
                "changed": False,
            }
            return without_nan | state | {"held": values.identifiers(site)}

        self.farms = [build_site_record(farm, farm["farm_id"]) for farm in farms]
        self.enterprises = [
            build_site_record(enterprise, enterprise["enterprise_id"])
            for enterprise in enterprises
        ]
        self.movements = list(movements)
        self.admin_units = admin_units
        self.last_id = max(
            (site["id"] for site in self.farms + self.enterprises), default=0
        )

    def _create(self, sites, row, **fields):
        self.last_id += 1
        sites.append(
            {
                "id": self.last_id,
                "ref_id": row["row_id"],
                "is_new": True,
                "changed": False,
            }
            | fields
        )
        return sites[-1]

    def farm_rows(self):
        return [
            farm | {"identifiers": ",".join(sorted(map(":".join, farm["held"])))}
            for farm in self.farms
        ]

    def new_farms(self, mentions):
        farm_index = _holders(self.farms)
        columns = ("sit_code", "producer_id", "adm3")
        rows = [
            {"row_id": row["row_id"]}
            | {name: values.clean_id(row[name]) for name in columns}
            for row in mentions
        ]
        rows = [row for row in rows if ("SIT_CODE", row["sit_code"]) not in farm_index]
        rows = [
            row for row in rows if ("PRODUCER_ID", row["producer_id"]) not in farm_index
        ]
        for column in ("sit_code", "producer_id"):
            first_by_code = {row[column]: row for row in reversed(rows)}
            rows = [
                row
                for row in rows
                if row[column] is None or first_by_code[row[column]] is row
            ]
        return rows

    def upsert_farms(self, feed):
        adm3_lookup = values.build_admin_lookup(self.admin_units, 3)
        index = {
            identifier: farms[-1] for identifier, farms in _holders(self.farms).items()
        }
        outcomes = []
        for row in feed:
            codes = (
                (kind, values.clean_id(row.get(column)))
                for kind, column in FARM_ID_COLUMNS.items()
            )
            identifiers = [pair for pair in codes if pair[1] is not None]
            adm3_id = adm3_lookup.get(values.parse_integer(row.get("adm3")))
            farm = {}
            matches = [index[pair] for pair in identifiers if pair in index]
            if adm3_id is None or not identifiers:
                outcome = "unknown_adm3" if adm3_id is None else "no_identifier"
            elif matches:
                farm = matches[0]
                unchanged = farm["adm3_id"] == adm3_id and farm["held"].issuperset(
                    identifiers
                )
                outcome = "unchanged" if unchanged else "updated"
                farm.update(
                    adm3_id=adm3_id,
                    held=farm["held"].union(identifiers),
                    changed=farm["changed"] or not unchanged,
                )
            else:
                farm = self._create(
                    self.farms,
                    row,
                    adm3_id=adm3_id,
                    held=set(identifiers),
                    farm_source="SIGMA",
                )
                index.update(dict.fromkeys(identifiers, farm))
                outcome = "created"
            outcomes.append(
                row
                | {
                    "outcome": outcome,
                    "is_new": farm.get("is_new"),
                    "ref_id": farm.get("ref_id"),
                }
            )
        return outcomes

    def upsert_enterprises(self, feed):
        adm2_lookup = values.build_admin_lookup(self.admin_units, 2)
        index = _holders(self.enterprises)
        initial_types = {site["id"]: site["site_type"] for site in self.enterprises}
        created, outcomes = {}, []
        for row in feed:
            codes = (
                (kind, values.clean_id(row.get(column)))
                for kind, column in ENTERPRISE_ID_COLUMNS.items()
            )
            site_type, identifiers = values.upper(row["site_type"]), [
                pair for pair in codes if pair[1] is not None
            ]
            fields = {
                "site_type": (
                    site_type if site_type in DIRECTORY_TYPES else "ENTERPRISE"
                ),
                "site_name": values.text(row["site_name"]),
                "adm2_id": adm2_lookup.get(values.parse_integer(row["adm2"])),
                "lat": values.coordinate(row["lat"]),
                "lon": values.coordinate(row["lon"]),
            }
            matches = []
            for pair in identifiers:
                ranked = sorted(
                    index.get(pair, []),
                    key=lambda site: initial_types[site["id"]] == fields["site_type"],
                )
                matches.append(
                    ranked[-1] if ranked else created.get((fields["site_type"], pair))
                )
            if not identifiers or None in (
                fields["adm2_id"],
                fields["site_name"],
                site_type,
            ):
                outcome = "rejected"
            elif site := next(filter(None, matches), None):
                fields["held"] = site["held"].union(identifiers)
                outcome = "unchanged" if site | fields == site else "updated"
                site.update(fields, changed=site["changed"] or outcome == "updated")
            else:
                site = self._create(
                    self.enterprises, row, held=set(identifiers), **fields
                )
                created.update(
                    {(fields["site_type"], pair): site for pair in identifiers}
                )
                outcome = "created"
            outcomes.append(row | {"outcome": outcome})
        return outcomes

    def load_movements(self, feed):
        farms = _holders(self.farms)
        enterprises = defaultdict(list)
        for (kind, code), sites in _holders(self.enterprises).items():
            enterprises[code] += [
                (kind, site["site_type"], site["id"]) for site in sites
            ]
        file_dates = defaultdict(set)
        stored_dates = defaultdict(list)
        for row in feed:
            file_dates[row["source_file"]] |= {
                values.parse_feed_date(row["move_date"])
            } - {None}
        periods = {
            name: (min(days), max(days)) for name, days in file_dates.items() if days
        }
        for movement in self.movements:
            stored_dates[movement["permit_id"]].append(movement["move_date"])

        outcomes = []
        for raw_row in feed:
            row = self._resolved(raw_row, farms, enterprises)
            period = periods.get(row["source_file"])
            if row["permit_id"] is None:
                row["outcome"] = "missing_permit_id"
            elif any(
                not period or (day and period[0] <= day <= period[1])
                for day in stored_dates[row["permit_id"]]
            ):
                row["outcome"] = "existing"
            else:
                row["outcome"] = next(self._problems(row), "inserted")
            if row["outcome"] == "inserted":
                self.movements.append(row)
                stored_dates[row["permit_id"]].append(row["move_date"])
            outcomes.append(row)
        return outcomes

    @staticmethod
    def _resolved(raw_row, farms, enterprises):
        row = dict(raw_row)
        row.update(
            permit_id=values.clean_id(raw_row["permit_id"]),
            move_date=values.parse_feed_date(raw_row["move_date"]),
        )
        row.update(
            species=(values.text(raw_row["species"]) or "").lower() or None,
            herd=values.herd(raw_row),
        )
        for side in SIDES:
            site_type = row[f"{side}_type"] = values.upper(raw_row[f"{side}_type"])
            sit_code, producer_id = (
                values.clean_id(raw_row.get(f"{side}_{suffix}"))
                for suffix in ("sit", "producer")
            )
            row[f"{side}_farm_id"] = row[f"{side}_enterprise_id"] = None
            if site_type == "FARM":
                matches = farms.get(("SIT_CODE", sit_code)) or farms.get(
                    ("PRODUCER_ID", producer_id)
                )
                row[f"{side}_farm_id"] = matches and matches[-1]["id"]
                continue
            matches_per_column = (
                [
                    entry
                    for entry in enterprises[
                        values.clean_id(raw_row.get(f"{side}_{column}"))
                    ]
                    if entry[0] == kind
                ]
                for kind, column in ENTERPRISE_ID_COLUMNS.items()
            )
            if matches := next(
                filter(None, matches_per_column), enterprises[producer_id]
            ):
                ranks = (
                    (kind == "PRODUCTIONUNIT_ID", match_type == site_type, site_id)
                    for kind, match_type, site_id in matches
                )
                row[f"{side}_enterprise_id"] = max(ranks)[-1]
        return row

    @staticmethod
    def _problems(row):
        for name, allowed in (
            ("origin_type", SITE_TYPES),
            ("dest_type", SITE_TYPES),
            ("species", SPECIES),
        ):
            if row[name] not in allowed:
                yield f"missing_{name}" if row[name] is None else f"invalid_{name}"
        for side in SIDES:
            entity = "farm" if row[f"{side}_type"] == "FARM" else "enterprise"
            if row[f"{side}_{entity}_id"] is None:
                yield f"{side}_{entity}_not_found"
        if not row["herd"]:
            yield "no_valid_counts"
        if row["move_date"] is None:
            yield "invalid_date"

    def reconcile_and_load(
        self, farm_mentions, enterprise_mentions, movements, directory, centroids
    ):
        """Upsert farms and enterprises, load movements, and return the row outcomes of each step."""
        return (
            self.upsert_farms(self.new_farms(farm_mentions)),
            self.upsert_enterprises(
                locate(enrich(enterprise_mentions, directory), centroids)
            ),
            self.load_movements(movements),
        )

    def run(self, permits, directory, centroids):
        movements = files.curate(permits)
        return self.reconcile_and_load(
            *files.mentions(movements), movements, directory, centroids
        )
