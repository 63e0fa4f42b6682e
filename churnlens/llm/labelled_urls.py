"""A small table of labelled URLs from which the URL filter learns; all hosts are made up.

Both kinds have the same top-level domains, so that the model doesn't go by them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Gambling, adult content, pirated software and media, counterfeit goods, pills, quick loans and link farms.
BLOCKED = """
https://www.lucky-casino-bonus.com/free-spins/register
https://casino-royal-slots.net/play/roulette
http://online-casino24.org/en/bonus?ref=77
https://bestcasinodeals.com/slots/free-spins
https://slots-jackpot.info/casino/welcome-bonus
https://m.megaslots777.net/play/jackpot
https://poker-freeroll.com/bonus/deposit
http://livepoker88.org/register/poker-bonus
https://sportbet-tips.com/betting/odds-today
https://betting-king.net/football/betting-tips
https://www.sure-bets365.org/odds/bonus
http://roulette-winner.com/casino/system
https://hot-xxx-videos.info/tube/watch/1883
https://freexxxtube.net/porn/hd/77120
https://www.porn-mega-tube.com/videos/amateur
http://sexcam-live.org/webcam/girls
https://live-sex-chat.com/cam/register
https://adult-sexdating.net/meet/tonight
https://xxx-dating-club.org/adult/profiles
http://nude-webcam-girls.com/live/xxx
https://amateur-porn.info/tube/hd/991
https://escort-dating24.net/adult/city
https://torrent-movies-hd.com/download/full-movie.torrent
https://www.freetorrents.org/torrent/2291/download
http://pirate-torrent-bay.com/search/movies
https://movies-free-download.net/watch/full-movie-hd
https://watch-free-movies-hd.org/stream/full-movie
https://crack-keygen-serial.com/download/photoshop-crack
http://serialcrack.info/keygen/office-crack.zip
https://cracked-software.net/free-download/full-crack
https://warez-download.com/keygen/2024/serial-key
https://getkeygen.org/crack/activator-download
https://apk-mod-crack.com/download/unlimited-coins
https://cheap-viagra-online.net/buy/no-prescription
http://buy-cialis-cheap.org/pills/order
https://discount-pills24.com/viagra/buy-now
https://online-pharmacy-cheap.info/buy/tramadol
https://www.diet-pills-miracle.net/weight-loss/buy-now
https://weight-loss-miracle.com/pills/free-trial
https://pharmacy-no-prescription.org/buy/xanax-cheap
https://replica-watches-cheap.com/buy/rolex-replica
http://cheap-replica-bags.net/louis/replica/sale
https://www.replica-outlet.org/cheap/handbags
https://cheap-jerseys-outlet.com/buy/replica-shoes
https://payday-loans-fast.info/apply/bad-credit
http://fast-cash-loans24.net/payday/apply-now
https://bad-credit-loan.com/fast-cash/apply
https://instant-payday-cash.org/loans/no-credit-check
https://earn-money-fast.com/bitcoin/double-your-cash
https://bitcoin-doubler.net/earn/free-bitcoin
http://free-bitcoin-bonus.org/earn/register
https://crypto-profit-system.com/earn-money/register
https://make-money-online24.info/free/earn-cash
https://free-gift-cards.net/claim/winner
http://you-are-winner.com/claim/free-iphone
https://free-iphone-giveaway.org/claim/now
https://buy-backlinks-cheap.com/seo/links
http://cheap-seo-backlinks.net/buy/links-pack
https://best-seo-links.org/backlinks/buy-now
https://buy-followers-cheap.com/instagram/likes
https://essay-writing-cheap.info/buy/essay-now
http://buy-essay-online24.net/cheap/order
https://hot-singles-dating.com/meet/girls-tonight
https://adult-tube-free.org/xxx/watch/5521
https://casino-bet-online.com/register/bonus
https://free-slots-casino.net/play/free-spins
https://keygen-torrent.org/download/crack.torrent
https://viagra-pills-discount.com/buy/cheap
""".split()

#: Encyclopedias, news, documentation, science, public bodies, schools, museums, forums, recipes and personal pages.
ALLOWED = """
https://encyclopedia.northfield.com/wiki/Photosynthesis
https://en.openlexicon.net/wiki/Roman_Empire
https://de.openlexicon.org/wiki/Quantenmechanik
https://fr.openlexicon.com/wiki/Histoire_de_France
https://es.openlexicon.info/wiki/Biolog%C3%ADa
https://www.daily-courier.net/2023/05/11/politics/election-results
https://news.riverside-herald.com/world/2022/11/climate-summit
http://www.harbour-times.org/news/local/2021/library-reopens
https://www.morgenblatt.de/politik/artikel/4411
https://journal-du-lac.fr/culture/2020/06/festival
https://elcorreodelsur.es/noticias/economia/8831
https://docs.treelib.com/en/latest/tutorial.html
https://docs.fastgrid.info/reference/api/index.html
https://developer.openmaps.net/guide/getting-started
https://manual.plainedit.com/stable/install.html
https://www.codeforge.org/projects/parser/issues/112
https://forum.linuxhelpers.com/t/kernel-module/9921
https://ask.mathcircle.net/questions/1182/prime-numbers
https://forum.gardeners.org/thread/5521/tomatoes
https://community.birdwatch.com/topic/311/owls
https://www.physics.lakeside.edu/research/optics
https://math.westbrook.edu/courses/linear-algebra/notes.html
https://www.uni-talheim.de/fakultaet/biologie
https://library.eastbridge.ac.uk/collections/maps
https://cs.hillcrest.edu/people/faculty/lectures/3
https://journals.openscience.net/article/10.1000/182
https://archive.preprints.org/abs/2101.00317
https://www.medicine-review.com/articles/vaccines-trial
https://www.health.northland.gov/diseases/influenza
https://www.parliament.northland.gov/bills/2019/44
https://data.city-of-elmwood.gov/dataset/air-quality
https://www.weather.northland.gov/forecast/week
https://www.stadt-talheim.de/buergerservice/formulare
https://museum.harbourtown.net/exhibitions/ceramics
https://www.nationalgallery-elm.org/paintings/landscape
https://www.history-society.com/essays/medieval-trade
https://books.openshelf.info/ebooks/1342/chapter-1.html
https://poetry.openshelf.net/authors/sonnets
https://www.grandmas-kitchen.com/recipes/apple-pie
https://recettes-simples.fr/desserts/tarte-aux-pommes
https://www.kochbuch-online.de/rezepte/kartoffelsuppe
https://cocina-facil.es/recetas/gazpacho
https://travel.walking-paths.org/alps/day-3
https://www.railway-guide.com/timetable/mountain-line
https://blog.annas-notebook.info/2018/04/learning-to-paint
https://blog.small-garden.net/en/roses/pruning
https://www.teachers-corner.com/lessons/fractions
https://school.maplewood.edu/library/reading-list
https://www.chess-club-elm.com/games/endgame-study
https://music-theory.net/lessons/harmony
https://astronomy.stargazers.org/observations/jupiter
https://www.geology-field.com/guide/minerals/quartz
https://wildlife.northland.info/species/red-fox
https://www.bike-repair.net/howto/change-a-tyre
https://www.carpentry-basics.com/guides/dovetail-joint
https://legal-aid.northland.org/guides/tenancy-rights
https://standards.openweb.com/html/forms.html
https://status.fastgrid.net/history/2023
https://www.orchestra-harbourtown.org/concerts/2024
https://theatre.elmwood.com/programme/hamlet
https://www.city-library.com/en/4410
https://blog.rosegarden.com/en/1201?page=2
https://m.weekly-letters.net/en/88.html
https://readings.hillside.org/fr/771/
https://www.lesesaal.com/de/15.html
https://cuentos-del-mar.net/es/902/
https://stories.oakwood.com/en/5120/
http://www.village-choir.org/en/317
https://www.language-learning.info/german/grammar/cases
""".split()


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, verdict) of every URL above; verdict is `block` or `allow`."""
    rows = [(url, "block") for url in BLOCKED] + [(url, "allow") for url in ALLOWED]
    return spark.createDataFrame(rows, "url string, verdict string")
