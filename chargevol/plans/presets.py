"""Settings of the four feeds.

Each feed turns the same charge extract into upload rows for one department
or site.  The values below are the identifiers the uploads must carry: the
partner and site numbers, the fixed departments, the charge-master prefix,
the exclusions, the modifier allow-list and the operating-room branches.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from chargevol.functions.codes import ALLOWED_MODIFIERS


@dataclass(frozen=True)
class Stamp:
    """Constant fields of every upload row."""

    partner: str = "729805"
    site: str = "NY0014"
    budget: str = "0"


@dataclass(frozen=True)
class OperatingRoom:
    """Operating-room rows of one organisation, counted as one fixed procedure."""

    org: str
    department: str
    code: str = "71045"


@dataclass(frozen=True)
class DirectFeed:
    """Mobile van: charge code plus all four modifiers, one fixed department."""

    name: str = "mobile_van"
    department: str = "MSHRIS21009"
    stamp: Stamp = field(default_factory=Stamp)


@dataclass(frozen=True)
class PrefixedFeed:
    """Nuclear medicine: exclusions, then codes translated through a prefixed master."""

    name: str = "nuclear_medicine"
    department: str = "MSHRIS21011"
    prefix: str = "154"
    excluded_location: str = "PP"
    excluded_visit: str = "86"
    stamp: Stamp = field(default_factory=Stamp)


@dataclass(frozen=True)
class ModalityFeed:
    """First site: department from modality and care setting, bare charge code."""

    name: str = "site_rm"
    operating_room: OperatingRoom = field(
        default_factory=lambda: OperatingRoom(org="RM", department="MSHRIS21008OR")
    )
    stamp: Stamp = field(default_factory=Stamp)


@dataclass(frozen=True)
class CdmFeed:
    """Second site: department and billing code from the charge master."""

    name: str = "site_qn"
    allowed_modifiers: tuple[str, ...] = ALLOWED_MODIFIERS
    operating_room: OperatingRoom = field(
        default_factory=lambda: OperatingRoom(org="QN", department="MSQRIS21008OR")
    )
    stamp: Stamp = field(default_factory=Stamp)


MOBILE_VAN = DirectFeed()
NUCLEAR_MEDICINE = PrefixedFeed()
SITE_RM = ModalityFeed()
SITE_QN = CdmFeed()
OPERATING_ROOMS = (SITE_RM.operating_room, SITE_QN.operating_room)


@dataclass(frozen=True)
class Presets:
    """The settings of all four feeds of a batch; each feed's name is its history key."""

    mobile_van: DirectFeed = MOBILE_VAN
    nuclear_medicine: PrefixedFeed = NUCLEAR_MEDICINE
    site_rm: ModalityFeed = SITE_RM
    site_qn: CdmFeed = SITE_QN

    @property
    def names(self) -> tuple[str, ...]:
        return (self.mobile_van.name, self.nuclear_medicine.name, self.site_rm.name, self.site_qn.name)


DEFAULT_PRESETS = Presets()

# Label of the monthly batch the extract belongs to.
BATCH_LABEL = "JAN2026"
